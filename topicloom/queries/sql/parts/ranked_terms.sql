-- uses: term_totals
SELECT
    (row_number() OVER (ORDER BY tf DESC, term) - 1)::INT AS term_id,
    *,
    ln(((SELECT count(*) FROM corpus) + 1) / (df + 1)) AS idf
FROM term_totals
WHERE df >= 5
