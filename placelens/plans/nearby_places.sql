-- Every (place, restaurant) pair within 1,500 m by the haversine formula.
WITH p AS (SELECT place_id, geometry.location.lat AS lat, geometry.location.lng AS lng, types FROM places),
pairs AS (
  SELECT a.place_id AS anchor_id, t.place_id,
         2 * 6371008.8 * asin(sqrt(least(1.0,
           pow(sin(radians(t.lat - a.lat) / 2), 2)
           + cos(radians(a.lat)) * cos(radians(t.lat)) * pow(sin(radians(t.lng - a.lng) / 2), 2)))) AS distance_m
  FROM p a, p t WHERE list_contains(t.types, 'restaurant'))
SELECT * FROM pairs WHERE distance_m <= 1500
