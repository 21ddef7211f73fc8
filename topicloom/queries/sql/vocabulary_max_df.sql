-- uses: article_texts as texts, term_totals
SELECT (row_number() OVER (ORDER BY tf DESC, term) - 1)::INT AS term_id, term, tf, df,
    df / (SELECT count(*) FROM corpus) AS df_share
FROM term_totals
WHERE df >= 5 AND 100 * df <= 85 * (SELECT count(*) FROM corpus)
QUALIFY term_id < 25000
