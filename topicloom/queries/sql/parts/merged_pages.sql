-- The articles after each page's latest edit, where that edit is newer than the page.
WITH latest AS (
    SELECT * FROM article_edits
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY edited_at DESC, edit_id DESC) = 1
), applied AS (
    SELECT latest.* FROM latest LEFT JOIN articles USING (article_id)
    WHERE updated_at IS NULL OR edited_at > updated_at
)
SELECT article_id, edit_id, text FROM applied WHERE edit_type <> 'delete'
UNION ALL
SELECT article_id, NULL, text FROM articles ANTI JOIN applied USING (article_id)
