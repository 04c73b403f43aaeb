-- Per reviewer: places, distinct reviews, time span and mean rating.
WITH a AS (SELECT * FROM review_lake WHERE author_name IS NOT NULL),
     p AS (SELECT author_name, count(DISTINCT place_id) AS places, min(time) AS first_time, max(time) AS last_time
           FROM a GROUP BY author_name),
     r AS (SELECT author_name, count(*) AS reviews FROM (SELECT DISTINCT author_name, place_id, time FROM a) GROUP BY author_name),
     m AS (SELECT author_name, avg(rating) AS rating_mean FROM (SELECT DISTINCT author_name, place_id, time, rating FROM a) GROUP BY author_name)
SELECT author_name, places, reviews, first_time, last_time, rating_mean
FROM p JOIN r USING (author_name) JOIN m USING (author_name)
