-- Per place: one row per author, then the summary measures.
SELECT place_id, count(*) AS reviewers, count(rating) AS reviews_count,
       avg(rating) AS rating_mean_score, avg(polarity) AS polarity_mean_score
FROM (
  SELECT *, row_number() OVER (PARTITION BY place_id, author_name
                               ORDER BY time DESC NULLS LAST, rating DESC NULLS LAST,
                                        polarity DESC NULLS LAST, text ASC NULLS LAST) AS rn
  FROM review_lake) WHERE rn = 1
GROUP BY place_id
