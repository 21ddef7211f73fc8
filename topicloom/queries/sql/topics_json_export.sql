-- uses: topic_terms
SELECT model_name, topic_id, any_value(len(doc_prior))::INT AS num_topics, count(*) AS vocab_size,
    string_agg(term, ' ' ORDER BY rank) FILTER (rank <= 15) AS terms,
    max(weight) AS first_weight,
    sum(weight) FILTER (rank <= 15) AS weight_sum
FROM topic_terms JOIN saved_models USING (model_name)
GROUP BY model_name, topic_id
