-- uses: beliefs
WITH totals AS (
    SELECT *,
        ln(total + 10) - 1 / (2 * (total + 10)) - 1 / (12 * (total + 10) ** 2)
        + 1 / (120 * (total + 10) ** 4) - 1 / (252 * (total + 10) ** 6)
        + 1 / (240 * (total + 10) ** 8) - 1 / (132 * (total + 10) ** 10)
        - list_sum([1 / (total + i) FOR i IN range(10)]) AS digamma_total
    FROM (SELECT *, list_sum(g) AS total FROM beliefs)
), fits AS (
    SELECT model_name, id, sum(x) AS mass,
        sum(x * (ln(list_dot_product(affinity, pull)) - digamma_total)) AS fit
    FROM totals JOIN model_entries USING (model_name, id)
    GROUP BY ALL
)
SELECT model_name, id, mass,
    fit - lgamma(total) + lgamma(list_sum(doc_prior)) - list_sum([
        lgamma(doc_prior[t]) - lgamma(g[t]) + (g[t] - doc_prior[t]) * (ln(pull[t]) - digamma_total)
        FOR t IN generate_series(1, len(g))
    ]) AS bound
FROM fits JOIN totals USING (model_name, id) JOIN models USING (model_name)
