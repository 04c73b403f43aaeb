-- One row per author across the whole lake, by a fixed order.
SELECT author_name, place_id, time, rating, polarity, text FROM (
  SELECT *, row_number() OVER (PARTITION BY author_name
                               ORDER BY time DESC NULLS LAST, place_id ASC NULLS LAST, rating DESC NULLS LAST,
                                        polarity DESC NULLS LAST, text ASC NULLS LAST) AS rn
  FROM review_lake) WHERE rn = 1
