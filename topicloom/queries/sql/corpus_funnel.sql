-- uses: article_texts as texts, term_weights
SELECT *,
    coalesce(lag(n_rows) OVER (ORDER BY position) - n_rows, 0) AS n_dropped,
    coalesce(100 * n_rows / nullif(max(n_rows) OVER (), 0), 0) AS retention_pct
FROM (
    SELECT 'loaded' AS stage, 1 AS position, count(*) AS n_rows FROM articles
    UNION ALL SELECT 'length_ok', 2, count(*) FROM tokenized WHERE length_ok
    UNION ALL SELECT 'tokens_ok', 3, count(*) FROM corpus
    UNION ALL SELECT 'has_terms', 4, count(DISTINCT id) FROM term_weights
)
