-- Each current registry name with its place's scoreboard measures.
WITH cur AS (SELECT place, place_id FROM (
  SELECT *, row_number() OVER (PARTITION BY place ORDER BY seq DESC) AS rn FROM tracked_places) WHERE rn = 1),
board AS (
  SELECT place_id, count(*) AS reviewers, count(rating) AS reviews_count,
         avg(rating) AS rating_mean_score, avg(polarity) AS polarity_mean_score
  FROM (SELECT *, row_number() OVER (PARTITION BY place_id, author_name
                                     ORDER BY time DESC NULLS LAST, rating DESC NULLS LAST,
                                              polarity DESC NULLS LAST, text ASC NULLS LAST) AS rn
        FROM review_lake) WHERE rn = 1 GROUP BY place_id)
SELECT cur.place, cur.place_id, coalesce(reviewers, 0) AS reviewers, coalesce(reviews_count, 0) AS reviews_count,
       rating_mean_score, polarity_mean_score
FROM cur LEFT JOIN board USING (place_id)
