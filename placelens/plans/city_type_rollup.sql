-- Distinct reviews and mean rating by (city, primary category), by city and overall.
WITH d AS (
  SELECT city, types[1] AS primary_type, rating
  FROM (SELECT DISTINCT city, types, place_id, author_name, time, rating FROM review_lake))
SELECT CAST(2 - grouping(city) - grouping(primary_type) AS INTEGER) AS level, city, primary_type,
       count(*) AS reviews, avg(rating) AS rating_mean
FROM d GROUP BY ROLLUP (city, primary_type)
