SELECT article_id, title, length(text)::INT AS n_chars
FROM articles
WHERE length(text) BETWEEN 100 AND 50000
