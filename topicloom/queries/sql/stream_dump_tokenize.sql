-- uses: dump_texts as texts, corpus
SELECT page_id AS id, revision,
    list_aggregate(tokens, 'string_agg', ' ') AS tokens, len(corpus.tokens)::INT AS n_tokens
FROM corpus
