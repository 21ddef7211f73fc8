-- uses: topic_terms
SELECT topic_id, rank, term, weight,
    printf('Topic %d: Top %d Terms', topic_id, count(*) OVER (PARTITION BY topic_id)) AS title,
    printf('%.3f', weight) AS label
FROM topic_terms
WHERE model_name = 'current' AND rank <= 15
