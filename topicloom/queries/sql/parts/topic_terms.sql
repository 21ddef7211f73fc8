SELECT *,
    mass / sum(mass) OVER (PARTITION BY model_name, topic_id) AS weight,
    (row_number() OVER (PARTITION BY model_name, topic_id ORDER BY mass DESC, term))::INT AS rank
FROM (
    SELECT model_name, term_id, term, unnest(masses) AS mass,
        (generate_subscripts(masses, 1) - 1)::INT AS topic_id
    FROM saved_weights JOIN saved_vocab USING (model_name, term_id)
)
