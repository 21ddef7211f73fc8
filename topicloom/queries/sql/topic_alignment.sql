-- uses: topic_terms
SELECT own.topic_id, other.model_name AS other_model, other.topic_id AS other_topic_id,
    sum(sqrt(own.weight * other.weight)) AS similarity,
    (count(*) FILTER (own.rank <= 15 AND other.rank <= 15))::INT AS n_shared_terms
FROM topic_terms AS own JOIN topic_terms AS other USING (term)
WHERE own.model_name = 'current' AND (other.model_name <> 'current' OR own.topic_id <> other.topic_id)
GROUP BY own.topic_id, other.model_name, other.topic_id
QUALIFY row_number() OVER (
    PARTITION BY own.topic_id, other.model_name ORDER BY round(similarity, 12) DESC, other.topic_id
) = 1
