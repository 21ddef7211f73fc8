-- uses: article_texts as texts, term_totals, topic_terms
SELECT topic_id,
    (row_number() OVER (PARTITION BY topic_id ORDER BY round(relevance, 9) DESC, term))::INT AS rank,
    term, weight, lift, relevance
FROM (
    SELECT topic_id, term, weight, lift, 0.6 * ln(weight) + 0.4 * ln(lift) AS relevance
    FROM (
        SELECT *, weight / (tf / (SELECT sum(tf) FROM term_totals)) AS lift
        FROM topic_terms JOIN term_totals USING (term)
        WHERE model_name = 'current'
    )
)
QUALIFY rank <= 15
