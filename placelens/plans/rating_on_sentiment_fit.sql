-- Per city: least-squares line of rating on polarity and its r squared.
WITH g AS (
  SELECT city, count(*) AS n, covar_pop(polarity, rating) AS cxy, var_pop(polarity) AS vx,
         var_pop(rating) AS vy, avg(polarity) AS mx, avg(rating) AS my
  FROM review_lake WHERE rating IS NOT NULL AND polarity IS NOT NULL GROUP BY city)
SELECT city, n,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - cxy / vx * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM g
