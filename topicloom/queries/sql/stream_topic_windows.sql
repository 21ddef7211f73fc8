-- uses: edit_texts as texts, current_model as models, scored
SELECT window_start, dominant_topic AS topic_id, count(*) AS n_edits, avg(probability) AS mean_probability
FROM (
    SELECT *, (edited_at AT TIME ZONE 'UTC')::DATE - unnest(range(7))::INT AS window_start
    FROM scored
    WHERE has_signal
)
GROUP BY ALL
