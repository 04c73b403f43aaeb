WITH fetches AS (
    SELECT response_id, fetched_at, result.place_id AS place_id
    FROM place_responses
    WHERE status = 'OK' AND result IS NOT NULL
), held AS (
    SELECT f.response_id, t.place, arg_max(t.place_id, t.seq) AS place_id, arg_max(t.written_at, t.seq) AS written_at
    FROM fetches f JOIN tracked_places t ON t.written_at <= f.fetched_at
    GROUP BY f.response_id, t.place
)
SELECT f.response_id, h.place, f.fetched_at, f.place_id, h.written_at
FROM fetches f LEFT JOIN held h ON h.response_id = f.response_id AND h.place_id = f.place_id
