-- Per restaurant: other restaurants within 1,500 m and the rating gap.
WITH p AS (SELECT place_id, geometry.location.lat AS lat, geometry.location.lng AS lng, rating,
                  coalesce(list_contains(types, 'restaurant'), false) AS is_r FROM places),
pairs AS (
  SELECT a.place_id AS anchor_id, t.rating AS other_rating
  FROM p a, p t
  WHERE a.is_r AND t.is_r AND a.place_id <> t.place_id
    AND 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(t.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(t.lat)) * pow(sin(radians(t.lng - a.lng) / 2), 2)))) <= 1500),
s AS (SELECT anchor_id, count(*) AS competitors, avg(other_rating) AS competitor_rating_mean FROM pairs GROUP BY anchor_id)
SELECT p.place_id, coalesce(competitors, 0) AS competitors, p.rating AS own_rating, competitor_rating_mean,
       p.rating - competitor_rating_mean AS rating_gap
FROM p LEFT JOIN s ON s.anchor_id = p.place_id WHERE p.is_r
