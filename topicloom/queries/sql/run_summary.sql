-- uses: article_texts as texts, tokenized
WITH checked AS (
    SELECT *, coalesce(
        min_text_length <= max_text_length AND min_tokens IS NOT NULL AND num_topics >= 2
        AND max_iterations >= 1 AND min_df >= 1 AND terms_per_topic >= 1
        AND coalesce(vocab_size, 1) >= 1, false) AS valid
    FROM run_configs
), kept AS (
    SELECT config_name, min_df, tokens
    FROM checked JOIN tokenized
        ON length(text) BETWEEN min_text_length AND max_text_length AND len(tokens) >= min_tokens
), sizes AS (
    SELECT config_name, count(*) AS docs, sum(len(tokens))::BIGINT AS words FROM kept GROUP BY ALL
), candidates AS (
    SELECT config_name, count(*) AS terms FROM (
        SELECT config_name
        FROM (SELECT config_name, min_df, unnest(list_distinct(tokens)) AS term FROM kept)
        GROUP BY config_name, min_df, term HAVING count(*) >= min_df
    ) GROUP BY ALL
)
SELECT config_name, valid,
    if(valid, coalesce(docs, 0), NULL) AS num_docs,
    if(valid, coalesce(words, 0), NULL) AS num_tokens,
    if(valid, least(coalesce(terms, 0), coalesce(vocab_size, 262144)), NULL) AS num_terms,
    if(valid, num_topics, NULL) AS num_topics
FROM checked LEFT JOIN sizes USING (config_name) LEFT JOIN candidates USING (config_name)
