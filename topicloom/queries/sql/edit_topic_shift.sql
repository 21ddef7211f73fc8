-- uses: page_history as texts, current_model as models, scored
SELECT edit_id, article_id, previous_edit_id, old_topic, dominant_topic AS new_topic,
    list_sum([sqrt(pair[1] * pair[2]) FOR pair IN list_zip(mixture, old_mixture)]) AS similarity,
    similarity < 0.5 AS off_topic
FROM (
    SELECT *,
        lag(edit_id) OVER history AS previous_edit_id,
        lag(dominant_topic) OVER history AS old_topic,
        lag(mixture) OVER history AS old_mixture
    FROM scored
    WHERE has_signal
    WINDOW history AS (PARTITION BY article_id ORDER BY made_at NULLS FIRST, edit_id NULLS LAST)
)
WHERE edit_id IS NOT NULL AND old_topic IS NOT NULL
