-- Every article, and every edit once that is no delete.
SELECT 'article' || article_id AS id, article_id, NULL::BIGINT AS edit_id, updated_at AS made_at, text
FROM articles
UNION
SELECT 'edit' || edit_id, article_id, edit_id, edited_at, text
FROM article_edits WHERE edit_type <> 'delete'
