-- One typed place row per successful response.
SELECT response_id, fetched_at, producer, result.place_id AS place_id, result.name AS name,
       result.geometry.location.lat AS lat, result.geometry.location.lng AS lng,
       result.user_ratings_total AS user_ratings_total,
       CAST(coalesce(len(result.reviews), 0) AS INTEGER) AS n_reviews
FROM place_responses WHERE status = 'OK' AND result IS NOT NULL
