-- uses: article_texts as texts, tokenized
SELECT creator_id, count(*) AS n_articles,
    count(*) FILTER (text IS NULL) AS n_null,
    count(*) FILTER (length(text) < 100) AS n_short,
    count(*) FILTER (length(text) > 50000) AS n_long,
    count(*) FILTER (length_ok AND len(tokens) < 15) AS n_few_tokens,
    count(*) FILTER (length_ok AND len(tokens) >= 15) AS n_kept,
    100 * count(*) FILTER (length_ok) / count(*) AS retention_pct
FROM tokenized
GROUP BY creator_id
