-- Per place and UTC month: distinct reviews, mean rating and polarity.
SELECT place_id, CAST(date_trunc('month', timezone('UTC', time)) AS DATE) AS month, count(*) AS reviews,
       avg(rating) AS rating_mean, avg(polarity) AS polarity_mean
FROM (SELECT DISTINCT place_id, author_name, time, rating, polarity FROM review_lake)
GROUP BY ALL
