-- Each lexicon word with its senses merged.
SELECT word, count(*) AS senses,
       avg(polarity) FILTER (WHERE intensity IS NULL) AS polarity,
       avg(subjectivity) FILTER (WHERE intensity IS NULL) AS subjectivity,
       avg(intensity) AS intensity, avg(intensity) IS NOT NULL AS is_intensifier
FROM sentiment_lexicon GROUP BY word
