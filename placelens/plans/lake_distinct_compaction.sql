-- Each distinct lake row once.
SELECT DISTINCT * FROM review_lake
