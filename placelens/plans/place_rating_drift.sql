-- Per place and UTC month: distinct rated reviews, mean rating and change from the previous month.
WITH m AS (
  SELECT place_id, CAST(date_trunc('month', timezone('UTC', time)) AS DATE) AS month,
         count(*) AS reviews, avg(rating) AS rating_mean
  FROM (SELECT DISTINCT place_id, author_name, time, rating FROM review_lake WHERE rating IS NOT NULL AND time IS NOT NULL)
  GROUP BY ALL)
SELECT place_id, month, reviews, rating_mean,
       lag(month) OVER (PARTITION BY place_id ORDER BY month) AS prev_month,
       rating_mean - lag(rating_mean) OVER (PARTITION BY place_id ORDER BY month) AS rating_change
FROM m
