-- Versions of each place's attributes across its successful responses.
WITH ok AS (
  SELECT result.place_id AS place_id, fetched_at, response_id, result.name AS name,
         result.user_ratings_total AS user_ratings_total, result.rating AS rating, result.types AS types
  FROM place_responses WHERE status = 'OK' AND result IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 THEN 1
                 WHEN name IS DISTINCT FROM lag(name) OVER w
                   OR user_ratings_total IS DISTINCT FROM lag(user_ratings_total) OVER w
                   OR rating IS DISTINCT FROM lag(rating) OVER w
                   OR types IS DISTINCT FROM lag(types) OVER w THEN 1 ELSE 0 END AS starts
  FROM ok WINDOW w AS (PARTITION BY place_id ORDER BY fetched_at, response_id)),
versioned AS (
  SELECT *, sum(starts) OVER (PARTITION BY place_id ORDER BY fetched_at, response_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM marked),
v AS (
  SELECT place_id, version, min(fetched_at) AS valid_from, count(*) AS responses,
         arg_min(name, (fetched_at, response_id)) AS name,
         arg_min(user_ratings_total, (fetched_at, response_id)) AS user_ratings_total,
         arg_min(rating, (fetched_at, response_id)) AS rating,
         arg_min(types, (fetched_at, response_id)) AS types,
         min((fetched_at, response_id)) AS first_key
  FROM versioned GROUP BY place_id, version)
SELECT place_id, CAST(version AS INTEGER) AS version, valid_from,
       lead(valid_from) OVER (PARTITION BY place_id ORDER BY version) AS valid_to,
       (SELECT name FROM versioned x WHERE x.place_id = v.place_id AND (x.fetched_at, x.response_id) = v.first_key) AS name,
       (SELECT user_ratings_total FROM versioned x WHERE x.place_id = v.place_id AND (x.fetched_at, x.response_id) = v.first_key) AS user_ratings_total,
       (SELECT rating FROM versioned x WHERE x.place_id = v.place_id AND (x.fetched_at, x.response_id) = v.first_key) AS rating,
       (SELECT types FROM versioned x WHERE x.place_id = v.place_id AND (x.fetched_at, x.response_id) = v.first_key) AS types,
       responses
FROM v
