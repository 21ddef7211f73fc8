-- Each edit once. A delete has no text.
SELECT DISTINCT edit_id AS id, * REPLACE (CASE WHEN edit_type <> 'delete' THEN text END AS text)
FROM article_edits
