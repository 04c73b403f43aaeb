-- Last write per exact typed name.
SELECT place, place_id, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY place ORDER BY seq DESC) AS rn FROM tracked_places) WHERE rn = 1
