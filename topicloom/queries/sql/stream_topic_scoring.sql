-- uses: edit_texts as texts, current_model as models, scored
SELECT edit_id, article_id, dominant_topic, probability, has_signal FROM scored
