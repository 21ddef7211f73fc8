-- uses: article_texts as texts, current_model as models, beliefs
SELECT id AS article_id, term, tf, (list_position(shares, list_max(shares)) - 1)::INT AS topic_id,
    list_max(shares) / list_sum(shares) AS responsibility
FROM (
    SELECT id, term, tf, [affinity[t] * pull[t] FOR t IN generate_series(1, len(g))] AS shares
    FROM beliefs JOIN model_entries USING (model_name, id)
)
