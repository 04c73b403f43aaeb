-- Per successful response: distinct reviews and those never seen before for that place.
WITH ok AS (SELECT response_id, result.place_id AS place_id, fetched_at, result.reviews AS rv
            FROM place_responses WHERE status = 'OK' AND result IS NOT NULL),
ids AS (SELECT DISTINCT place_id, response_id, fetched_at, r.author_name AS a, r.time AS t
        FROM (SELECT place_id, response_id, fetched_at, unnest(rv) AS r FROM ok)),
firsts AS (SELECT place_id, a, t, arg_min(response_id, (fetched_at, response_id)) AS first_id
           FROM ids GROUP BY place_id, a, t),
cnt AS (SELECT response_id, count(*) AS reviews FROM ids GROUP BY response_id),
nw AS (SELECT first_id AS response_id, count(*) AS new_reviews FROM firsts GROUP BY first_id)
SELECT ok.response_id, ok.place_id, ok.fetched_at, coalesce(reviews, 0) AS reviews, coalesce(new_reviews, 0) AS new_reviews
FROM ok LEFT JOIN cnt USING (response_id) LEFT JOIN nw USING (response_id)
