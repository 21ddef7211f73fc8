-- uses: article_texts as texts, corpus
SELECT article_id, len(tokens)::INT AS n_tokens, list_unique(tokens)::INT AS n_distinct FROM corpus
