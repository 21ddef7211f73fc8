-- uses: pieces
SELECT word, count(id) AS n_removed, count(DISTINCT id) AS n_articles
FROM stop_list LEFT JOIN (SELECT * FROM pieces WHERE length_ok AND outcome = 'stop_word') USING (word)
GROUP BY word
