-- uses: article_texts as texts, current_model as models, heat_map_sample
WITH top_terms AS (SELECT * FROM topic_terms WHERE model_name = 'current' AND rank <= 15)
SELECT 'bars' AS report, topic_id, term AS item, weight AS value FROM top_terms
UNION ALL
SELECT 'cloud', topic_id, term, weight / max(weight) OVER (PARTITION BY topic_id) FROM top_terms
UNION ALL
SELECT 'dominance', dominant_topic, 'articles', count(*) FROM scored GROUP BY dominant_topic
UNION ALL
SELECT 'heatmap', (generate_subscripts(mixture, 1) - 1)::INT, label, unnest(mixture) FROM heat_map_sample
