-- uses: article_texts as texts, every_model as models, document_bounds
WITH costs AS (
    SELECT model_name, sum(cost) AS cost FROM (
        SELECT model_name,
            lgamma(sum(mass)) - lgamma(sum(term_prior))
            + sum(lgamma(term_prior) - lgamma(mass) + (mass - term_prior) * log_affinity) AS cost
        FROM log_affinities JOIN models USING (model_name)
        GROUP BY model_name, topic_id
    ) GROUP BY model_name
)
SELECT model_name, count(id) AS n_docs, coalesce(sum(mass), 0) AS feature_mass,
    coalesce(sum(bound), 0) - cost AS log_likelihood,
    (cost - sum(bound)) / sum(mass) AS log_perplexity
FROM costs LEFT JOIN document_bounds USING (model_name)
GROUP BY model_name, cost
