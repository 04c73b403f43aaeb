-- Per place: rows, distinct reviews, exact copies and rows per review.
WITH r AS (SELECT place_id, count(*) AS n FROM review_lake GROUP BY place_id),
     v AS (SELECT place_id, count(*) AS reviews FROM (SELECT DISTINCT place_id, author_name, time FROM review_lake) GROUP BY place_id),
     d AS (SELECT place_id, count(*) AS dn FROM (SELECT DISTINCT * FROM review_lake) GROUP BY place_id)
SELECT r.place_id, r.n AS rows, v.reviews, r.n - d.dn AS exact_copies, r.n / v.reviews AS repeat_ratio
FROM r JOIN v USING (place_id) JOIN d USING (place_id)
