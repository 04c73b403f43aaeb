-- Reviews of each current name's place from its latest successful response.
WITH cur AS (SELECT place, place_id FROM (
  SELECT *, row_number() OVER (PARTITION BY place ORDER BY seq DESC) AS rn FROM tracked_places) WHERE rn = 1),
latest AS (SELECT * FROM (
  SELECT result.place_id AS pid, response_id, result,
         row_number() OVER (PARTITION BY result.place_id ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM place_responses WHERE status = 'OK' AND result IS NOT NULL) WHERE rn = 1),
ex AS (SELECT cur.place, cur.place_id, latest.response_id,
              unnest(generate_series(0, len(latest.result.reviews) - 1)) AS i, latest.result.reviews AS rv
       FROM cur JOIN latest ON latest.pid = cur.place_id)
SELECT place, place_id, response_id, CAST(i AS INTEGER) AS review_index, rv[i + 1].author_name AS author_name,
       to_timestamp(rv[i + 1].time) AS time, rv[i + 1].rating AS rating, rv[i + 1].text AS text
FROM ex
