-- uses: page_versions as texts, current_model as models, scored
SELECT article_id,
    max(dominant_topic) FILTER (side = 'before') AS old_topic,
    max(dominant_topic) FILTER (side = 'after') AS new_topic,
    CASE
        WHEN old_topic IS NULL THEN 'added'
        WHEN new_topic IS NULL THEN 'removed'
        WHEN count(edit_id) > 0 THEN 'rescored'
        ELSE 'untouched'
    END AS change
FROM scored
GROUP BY article_id
