-- Lake rows whose name contains the stripped query.
SELECT place_id, name, author_name, time, rating, polarity
FROM review_lake WHERE contains(name, trim(' Olive Tree '))
