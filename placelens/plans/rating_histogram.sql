-- Per place and rating: distinct reviews and their share.
WITH d AS (SELECT DISTINCT place_id, author_name, time, rating FROM review_lake WHERE rating IS NOT NULL),
     c AS (SELECT place_id, rating, count(*) AS reviews FROM d GROUP BY place_id, rating)
SELECT place_id, rating, reviews, reviews / sum(reviews) OVER (PARTITION BY place_id) AS share FROM c
