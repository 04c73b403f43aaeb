-- Per city: population correlation of rating with polarity and with subjectivity.
WITH r AS (SELECT * FROM review_lake WHERE rating IS NOT NULL)
SELECT city,
       count(*) FILTER (WHERE polarity IS NOT NULL) AS n,
       covar_pop(rating, polarity) FILTER (WHERE polarity IS NOT NULL)
         / nullif(stddev_pop(rating) FILTER (WHERE polarity IS NOT NULL)
                  * stddev_pop(polarity) FILTER (WHERE polarity IS NOT NULL), 0) AS r_rating_polarity,
       covar_pop(rating, subjectivity) FILTER (WHERE subjectivity IS NOT NULL)
         / nullif(stddev_pop(rating) FILTER (WHERE subjectivity IS NOT NULL)
                  * stddev_pop(subjectivity) FILTER (WHERE subjectivity IS NOT NULL), 0) AS r_rating_subjectivity
FROM r GROUP BY city
