-- uses: article_texts as texts, term_totals
WITH settings AS (
    SELECT min_df, unnest([1000, 5000, 25000]) AS vocab_cap FROM (VALUES (2), (5), (20)) AS t(min_df)
), chosen AS (
    SELECT min_df, vocab_cap, term FROM settings JOIN term_totals ON df >= min_df
    QUALIFY row_number() OVER (PARTITION BY min_df, vocab_cap ORDER BY tf DESC, term) <= vocab_cap
)
SELECT min_df, vocab_cap, count(DISTINCT term) AS n_terms, count(id) AS n_entries,
    coalesce(sum(tf) / (SELECT sum(tf) FROM bags), 0) AS token_coverage,
    (SELECT count(*) FROM corpus) - count(DISTINCT id) AS n_empty
FROM settings LEFT JOIN chosen USING (min_df, vocab_cap) LEFT JOIN bags USING (term)
GROUP BY min_df, vocab_cap
