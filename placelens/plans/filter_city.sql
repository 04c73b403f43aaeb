-- Lake rows of one city, compared exactly.
SELECT place_id, name, author_name, time, rating FROM review_lake WHERE city = 'Esterhaven'
