-- uses: article_texts as texts, current_model as models, scored
SELECT article_id, dominant_topic, probability, has_signal FROM scored
