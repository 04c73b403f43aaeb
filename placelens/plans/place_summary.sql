-- Flagship: filter by name, keep one row per author across matched places, then average.
WITH matched AS (
  SELECT * FROM review_lake WHERE contains(name, 'Olive Tree')
), ranked AS (
  SELECT rating, polarity,
         row_number() OVER (PARTITION BY author_name
                            ORDER BY time DESC NULLS LAST, place_id ASC NULLS LAST, rating DESC NULLS LAST,
                                     polarity DESC NULLS LAST, text ASC NULLS LAST) AS rn
  FROM matched
)
SELECT avg(rating) AS rating_mean_score, avg(polarity) AS polarity_mean_score,
       count(rating) AS reviews_count
FROM ranked WHERE rn = 1
