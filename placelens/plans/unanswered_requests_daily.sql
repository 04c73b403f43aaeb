-- Per UTC day: review requests, those the summary could not answer, and their share.
WITH req AS (SELECT request_id, sent_at, regexp_replace(coalesce(text, ''), '^\s+|\s+$', '', 'g') AS query
             FROM chat_requests WHERE command = 'review'),
q AS (SELECT DISTINCT query FROM req),
m AS (SELECT q.query, l.* FROM q JOIN review_lake l ON contains(l.name, q.query)),
d AS (SELECT query, rating, polarity,
             row_number() OVER (PARTITION BY query, author_name
                                ORDER BY time DESC NULLS LAST, place_id ASC NULLS LAST, rating DESC NULLS LAST,
                                         polarity DESC NULLS LAST, text ASC NULLS LAST) AS rn FROM m),
s AS (SELECT query, avg(rating) AS r, avg(polarity) AS p FROM d WHERE rn = 1 GROUP BY query),
f AS (SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day, (s.r IS NOT NULL AND s.p IS NOT NULL) AS found
      FROM req LEFT JOIN s USING (query))
SELECT day, count(*) AS requests, count(*) FILTER (WHERE NOT found) AS not_found,
       count(*) FILTER (WHERE NOT found) / count(*) AS share
FROM f GROUP BY day
