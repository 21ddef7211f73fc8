-- uses: article_texts as texts, current_model as models, document_bounds
SELECT article_id, coalesce(mass, 0) AS feature_mass, coalesce(bound, 0) AS log_likelihood,
    -bound / mass AS log_perplexity
FROM corpus LEFT JOIN document_bounds USING (id)
