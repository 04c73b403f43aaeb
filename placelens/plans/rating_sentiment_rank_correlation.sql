WITH rated AS (
    SELECT city, rating, polarity FROM review_lake WHERE rating IS NOT NULL AND polarity IS NOT NULL
), grouped AS (
    SELECT 0 AS level, NULL AS city, rating, polarity FROM rated
    UNION ALL
    SELECT 1, city, rating, polarity FROM rated
), ranked AS (
    SELECT level, city,
        rank() OVER (PARTITION BY level, city ORDER BY rating)
            + (count(*) OVER (PARTITION BY level, city, rating) - 1) / 2.0 AS x,
        rank() OVER (PARTITION BY level, city ORDER BY polarity)
            + (count(*) OVER (PARTITION BY level, city, polarity) - 1) / 2.0 AS y
    FROM grouped
)
SELECT level, city, count(*) AS n, CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(x, y) END AS r_rank
FROM ranked
GROUP BY level, city
