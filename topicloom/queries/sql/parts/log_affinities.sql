-- digamma(mass) - digamma(the topic's total mass). The total is the row with a null term.
-- uses: topic_terms
WITH digammas AS (
    SELECT *,
        ln(mass + 10) - 1 / (2 * (mass + 10)) - 1 / (12 * (mass + 10) ** 2)
        + 1 / (120 * (mass + 10) ** 4) - 1 / (252 * (mass + 10) ** 6)
        + 1 / (240 * (mass + 10) ** 8) - 1 / (132 * (mass + 10) ** 10)
        - list_sum([1 / (mass + i) FOR i IN range(10)]) AS digamma
    FROM (
        SELECT model_name, topic_id, term, sum(mass) AS mass
        FROM topic_terms SEMI JOIN models USING (model_name)
        GROUP BY model_name, topic_id, ROLLUP (term)
    )
)
SELECT model_name, topic_id, one.term, one.mass, one.digamma - total.digamma AS log_affinity
FROM digammas AS one JOIN digammas AS total USING (model_name, topic_id)
WHERE one.term IS NOT NULL AND total.term IS NULL
