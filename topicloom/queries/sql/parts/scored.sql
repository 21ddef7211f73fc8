-- uses: beliefs
SELECT *,
    (list_position(mixture, list_max(mixture)) - 1)::INT AS dominant_topic,
    list_max(mixture) AS probability
FROM (
    SELECT * EXCLUDE (g, pull, doc_prior),
        g IS NOT NULL AS has_signal,
        coalesce([v / list_sum(g) FOR v IN g], [0::DOUBLE FOR p IN doc_prior]) AS mixture
    FROM (SELECT * EXCLUDE (tokens), unnest((SELECT list(model_name) FROM models)) AS model_name FROM corpus)
    JOIN (SELECT model_name, doc_prior FROM models) USING (model_name)
    LEFT JOIN beliefs USING (model_name, id)
)
