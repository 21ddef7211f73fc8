SELECT word, count(*) FILTER (lang = 'id') AS n_id, count(*) FILTER (lang = 'en') AS n_en
FROM stop_words
WHERE lang IN ('id', 'en') AND word <> ''
GROUP BY word
