-- One row per review of each successful response.
WITH ex AS (SELECT response_id, result.place_id AS place_id, result.name AS name, result.reviews AS rv,
                   unnest(generate_series(0, len(result.reviews) - 1)) AS i
            FROM place_responses WHERE status = 'OK' AND result IS NOT NULL AND len(result.reviews) > 0)
SELECT response_id, CAST(i AS INTEGER) AS review_index, place_id, name, rv[i + 1].time AS time,
       rv[i + 1].author_name AS author_name, rv[i + 1].author_url AS author_url,
       rv[i + 1].text AS text, rv[i + 1].rating AS rating
FROM ex
