-- uses: article_texts as texts, pieces
SELECT lang, outcome,
    count(*) AS n_pieces, count(DISTINCT word) AS n_distinct, count(DISTINCT id) AS n_articles
FROM pieces JOIN texts USING (id)
WHERE length_ok
GROUP BY ALL
