-- Rows and mean rating per amenity flag and value.
WITH r AS (SELECT * FROM review_lake WHERE rating IS NOT NULL),
     u AS (
       SELECT 'beer' AS flag, serves_beer AS value, rating FROM r UNION ALL
       SELECT 'breakfast', serves_breakfast, rating FROM r UNION ALL
       SELECT 'brunch', serves_brunch, rating FROM r UNION ALL
       SELECT 'dinner', serves_dinner, rating FROM r UNION ALL
       SELECT 'lunch', serves_lunch, rating FROM r UNION ALL
       SELECT 'vegetarian_food', serves_vegetarian_food, rating FROM r UNION ALL
       SELECT 'wine', serves_wine, rating FROM r)
SELECT flag, value, count(*) AS rows, avg(rating) AS rating_mean FROM u GROUP BY flag, value
