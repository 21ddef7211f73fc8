-- uses: merged_pages
SELECT side || article_id AS id, * FROM (
    SELECT 'before' AS side, article_id, NULL::BIGINT AS edit_id, text FROM articles
    UNION ALL
    SELECT 'after', * FROM merged_pages
)
