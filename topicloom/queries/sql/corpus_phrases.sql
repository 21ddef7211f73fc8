-- uses: article_texts as texts, corpus, pieces
SELECT phrase, tf, df, CASE WHEN tf = m THEN 1 ELSE ln(tf * m / (a * b)) / ln(m / tf) END AS npmi
FROM (
    SELECT one.word || ' ' || two.word AS phrase, count(*) AS tf, count(DISTINCT one.id) AS df,
        sum(count(*)) OVER ()::DOUBLE AS m,
        sum(count(*)) OVER (PARTITION BY one.word)::DOUBLE AS a,
        sum(count(*)) OVER (PARTITION BY two.word)::DOUBLE AS b
    FROM pieces AS one JOIN pieces AS two ON one.id = two.id AND one.place + 1 = two.place
    WHERE one.outcome = 'kept' AND two.outcome = 'kept' AND one.id IN (SELECT id FROM corpus)
    GROUP BY one.word, two.word
)
WHERE df >= 5 AND round(npmi, 9) >= 0.5
