-- The five newest distinct reviews of each place.
SELECT place_id, CAST(rn AS INTEGER) AS rank, time, author_name, rating, text FROM (
  SELECT *, row_number() OVER (PARTITION BY place_id
                               ORDER BY time DESC NULLS LAST, author_name ASC NULLS LAST,
                                        rating ASC NULLS LAST, text ASC NULLS LAST) AS rn
  FROM (SELECT DISTINCT place_id, time, author_name, rating, text FROM review_lake)) WHERE rn <= 5
