SELECT article_id AS id, * FROM articles
