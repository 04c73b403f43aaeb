-- The catalog merged with each place's latest successful response.
WITH latest AS (SELECT * FROM (
  SELECT result.place_id AS place_id, result.name AS name, result.user_ratings_total AS user_ratings_total,
         result.rating AS rating, result.geometry.location.lat AS lat, result.geometry.location.lng AS lng,
         fetched_at, row_number() OVER (PARTITION BY result.place_id ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM place_responses WHERE status = 'OK' AND result IS NOT NULL) WHERE rn = 1)
SELECT place_id, name, user_ratings_total, rating, lat, lng, 'response' AS source, fetched_at AS updated_at FROM latest
UNION ALL
SELECT place_id, name, user_ratings_total, rating, geometry.location.lat, geometry.location.lng, 'catalog',
       CAST(NULL AS TIMESTAMPTZ)
FROM places WHERE place_id NOT IN (SELECT place_id FROM latest WHERE place_id IS NOT NULL)
