-- uses: edit_texts as texts, current_model as models, scored
SELECT texts.article_id, texts.edit_id, count(*) OVER (PARTITION BY texts.article_id) AS n_edits,
    CASE
        WHEN texts.edit_type = 'delete' THEN 'deleted'
        WHEN dominant_topic IS NULL THEN 'filtered'
        ELSE 'scored'
    END AS state,
    dominant_topic
FROM texts LEFT JOIN scored USING (id)
QUALIFY row_number() OVER (
    PARTITION BY texts.article_id ORDER BY texts.edited_at DESC, texts.edit_id DESC
) = 1
