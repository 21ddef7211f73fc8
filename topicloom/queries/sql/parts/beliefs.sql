-- The final Dirichlet parameters g of each text with signal, and pull = exp(digamma(g)).
-- All g start at 1; only the ratios of pull matter, so it can start at 1 too.
-- uses: model_entries
WITH RECURSIVE passes AS (
    SELECT DISTINCT model_name, id,
        [1::DOUBLE FOR p IN doc_prior] AS g, [1::DOUBLE FOR p IN doc_prior] AS pull, false AS settled
    FROM model_entries JOIN models USING (model_name)
    WHERE x > 0
    UNION ALL
    SELECT model_name, id,
        list(v ORDER BY topic),
        list(exp(
            ln(v + 10) - 1 / (2 * (v + 10)) - 1 / (12 * (v + 10) ** 2)
            + 1 / (120 * (v + 10) ** 4) - 1 / (252 * (v + 10) ** 6)
            + 1 / (240 * (v + 10) ** 8) - 1 / (132 * (v + 10) ** 10)
            - list_sum([1 / (v + i) FOR i IN range(10)])
        ) ORDER BY topic),
        avg(abs(v - previous)) <= 0.001
    FROM (
        SELECT model_name, id, topic, previous, doc_prior[topic] + votes AS v
        FROM (
            SELECT model_name, id, topic, any_value(previous) AS previous, sum(vote) AS votes
            FROM (
                SELECT model_name, id, generate_subscripts(g, 1) AS topic, unnest(g) AS previous,
                    scale * unnest(affinity) * unnest(pull) AS vote
                FROM (
                    SELECT *, x / list_dot_product(affinity, pull) AS scale
                    FROM passes JOIN model_entries USING (model_name, id)
                    WHERE NOT settled
                )
            )
            GROUP BY model_name, id, topic
        ) JOIN models USING (model_name)
    )
    GROUP BY model_name, id
)
SELECT model_name, id, g, pull FROM passes WHERE settled
