-- uses: article_texts as texts, current_model as models, scored
SELECT topic_id, topic_id + 1 AS position,
    count(id) AS n_articles, count(*) FILTER (NOT has_signal) AS n_no_signal,
    count(id) / greatest((SELECT count(*) FROM scored), 1) AS share
FROM (SELECT (generate_subscripts(doc_prior, 1) - 1)::INT AS topic_id FROM models)
LEFT JOIN scored ON dominant_topic = topic_id
GROUP BY topic_id
