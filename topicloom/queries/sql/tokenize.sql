-- uses: article_texts as texts, tokenized
SELECT article_id, coalesce(list_aggregate(tokens, 'string_agg', ' '), '') AS tokens, len(tokenized.tokens)::INT AS n_tokens
FROM tokenized
