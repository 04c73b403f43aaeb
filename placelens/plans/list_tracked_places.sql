-- Every current name, sorted, joined with ' | '.
WITH cur AS (SELECT place FROM (
  SELECT *, row_number() OVER (PARTITION BY place ORDER BY seq DESC) AS rn FROM tracked_places) WHERE rn = 1)
SELECT coalesce(string_agg(place, ' | ' ORDER BY place), '') AS places, count(*) AS n_names FROM cur
