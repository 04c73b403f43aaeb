-- Per place in the search index: documents, typed means and time problems.
WITH d AS (
  SELECT data.place_id AS place_id,
         CASE WHEN regexp_full_match(trim(data.rating), '[+-]?[0-9]+(\.[0-9]*)?')
              THEN TRY_CAST(regexp_extract(trim(data.rating), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS rating,
         CASE WHEN regexp_full_match(data.polarity, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(data.polarity AS DOUBLE) END AS polarity,
         CASE WHEN regexp_full_match(data.time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN TRY_STRPTIME(data.time, '%Y-%m-%d %H:%M:%S')
              WHEN regexp_full_match(data.time, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_STRPTIME(data.time, '%Y-%m-%d')
              WHEN regexp_full_match(data.time, '[0-9]{1,15}')
                THEN make_timestamp(TRY_CAST(data.time AS BIGINT) * 1000) END AS t
  FROM search_docs)
SELECT place_id, count(*) AS docs, avg(rating) AS rating_mean, avg(polarity) AS polarity_mean,
       count(*) FILTER (WHERE t IS NULL) AS bad_time,
       count(*) FILTER (WHERE t < TIMESTAMP '2000-01-01') AS before_2000
FROM d GROUP BY place_id
