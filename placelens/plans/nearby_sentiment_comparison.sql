-- Per restaurant: its scoreboard polarity against restaurants within 1,500 m (brute force).
WITH p AS (SELECT place_id, geometry.location.lat AS lat, geometry.location.lng AS lng,
                  coalesce(list_contains(types, 'restaurant'), false) AS is_r FROM places),
sb AS (
  SELECT place_id, avg(polarity) AS polarity FROM (
    SELECT *, row_number() OVER (PARTITION BY place_id, author_name
                                 ORDER BY time DESC NULLS LAST, rating DESC NULLS LAST,
                                          polarity DESC NULLS LAST, text ASC NULLS LAST) AS rn
    FROM review_lake) WHERE rn = 1 GROUP BY place_id),
pairs AS (
  SELECT a.place_id AS anchor_id, t.place_id AS other
  FROM p a, p t
  WHERE a.is_r AND t.is_r AND a.place_id <> t.place_id
    AND 2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin(radians(t.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(t.lat)) * pow(sin(radians(t.lng - a.lng) / 2), 2)))) <= 1500),
s AS (SELECT anchor_id, count(*) AS neighbours, avg(sb.polarity) AS neighbour_polarity_mean
      FROM pairs LEFT JOIN sb ON sb.place_id = pairs.other GROUP BY anchor_id)
SELECT p.place_id, coalesce(neighbours, 0) AS neighbours, sb.polarity AS own_polarity,
       neighbour_polarity_mean, sb.polarity - neighbour_polarity_mean AS polarity_gap
FROM p LEFT JOIN sb USING (place_id) LEFT JOIN s ON s.anchor_id = p.place_id WHERE p.is_r
