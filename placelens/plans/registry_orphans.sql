-- Current names whose place is missing from the catalog or never fetched successfully.
WITH cur AS (SELECT place, place_id FROM (
  SELECT *, row_number() OVER (PARTITION BY place ORDER BY seq DESC) AS rn FROM tracked_places) WHERE rn = 1),
f AS (
  SELECT place, place_id,
         place_id IN (SELECT place_id FROM places) AS in_catalog,
         place_id IN (SELECT result.place_id FROM place_responses WHERE status = 'OK' AND result IS NOT NULL
                      AND result.place_id IS NOT NULL) AS has_ok_response
  FROM cur)
SELECT * FROM f WHERE NOT in_catalog OR NOT has_ok_response
