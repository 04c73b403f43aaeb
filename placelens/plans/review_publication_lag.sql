-- Per producer: new reviews and their lag in hours (lower median and maximum).
WITH ok AS (SELECT response_id, result.place_id AS place_id, fetched_at, producer, result.reviews AS rv
            FROM place_responses WHERE status = 'OK' AND result IS NOT NULL),
ids AS (SELECT DISTINCT place_id, response_id, fetched_at, producer, r.author_name AS a, r.time AS t
        FROM (SELECT place_id, response_id, fetched_at, producer, unnest(rv) AS r FROM ok)),
firsts AS (SELECT arg_min(producer, (fetched_at, response_id)) AS producer,
                  (epoch_us(min(fetched_at)) - t * 1000000) / 3600000000.0 AS lag
           FROM ids GROUP BY place_id, a, t)
SELECT producer, count(*) AS new_reviews, quantile_disc(lag, 0.5) AS median_lag_hours, max(lag) AS max_lag_hours
FROM firsts GROUP BY producer
