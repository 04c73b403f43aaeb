-- Place ids held by two or more current names.
WITH cur AS (SELECT place, place_id FROM (
  SELECT *, row_number() OVER (PARTITION BY place ORDER BY seq DESC) AS rn FROM tracked_places) WHERE rn = 1)
SELECT place_id, list_sort(list(place)) AS names, count(*) AS n_names FROM cur GROUP BY place_id HAVING count(*) >= 2
