-- The place summary of every review request (brute force over all requests and rows).
WITH req AS (SELECT request_id, regexp_replace(coalesce(text, ''), '^\s+|\s+$', '', 'g') AS query
             FROM chat_requests WHERE command = 'review'),
q AS (SELECT DISTINCT query FROM req),
m AS (SELECT q.query, l.* FROM q JOIN review_lake l ON contains(l.name, q.query)),
d AS (SELECT query, rating, polarity,
             row_number() OVER (PARTITION BY query, author_name
                                ORDER BY time DESC NULLS LAST, place_id ASC NULLS LAST, rating DESC NULLS LAST,
                                         polarity DESC NULLS LAST, text ASC NULLS LAST) AS rn FROM m),
s AS (SELECT query, avg(rating) AS r, avg(polarity) AS p, count(rating) AS c FROM d WHERE rn = 1 GROUP BY query)
SELECT request_id, req.query, s.r AS rating_mean_score, round(s.p, 2) AS polarity_mean_score,
       coalesce(s.c, 0) AS reviews_count, (s.r IS NOT NULL AND s.p IS NOT NULL) AS found
FROM req LEFT JOIN s USING (query)
