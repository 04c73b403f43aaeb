-- Fetch health of every tracked place id.
WITH ids AS (SELECT DISTINCT place_id FROM (
  SELECT *, row_number() OVER (PARTITION BY place ORDER BY seq DESC) AS rn FROM tracked_places) WHERE rn = 1),
r AS (SELECT result.place_id AS place_id, fetched_at, response_id, status FROM place_responses WHERE result IS NOT NULL),
s AS (SELECT place_id, count(*) AS responses, count(*) FILTER (WHERE status = 'OK') AS ok_responses,
             arg_max(fetched_at, (fetched_at, response_id)) AS last_fetched_at,
             arg_max(status, (fetched_at, response_id)) AS last_status,
             max(fetched_at) FILTER (WHERE status = 'OK') AS last_ok_at
      FROM r GROUP BY place_id)
SELECT ids.place_id, coalesce(responses, 0) AS responses, coalesce(ok_responses, 0) AS ok_responses,
       last_fetched_at, last_status, last_ok_at
FROM ids LEFT JOIN s USING (place_id)
