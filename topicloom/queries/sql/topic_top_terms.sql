-- uses: topic_terms
SELECT model_name, topic_id, rank, term_id, term, weight FROM topic_terms WHERE rank <= 15
