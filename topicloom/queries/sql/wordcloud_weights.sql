-- uses: topic_terms
SELECT topic_id, term, weight, weight / max(weight) OVER (PARTITION BY topic_id) AS relative_size,
    topic_id // 4 AS grid_row, topic_id % 4 AS grid_column
FROM topic_terms
WHERE model_name = 'current' AND rank <= 15
