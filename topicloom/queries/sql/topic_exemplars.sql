-- uses: article_texts as texts, current_model as models, scored
SELECT dominant_topic AS topic_id,
    (row_number() OVER (
        PARTITION BY dominant_topic ORDER BY round(probability, 5) DESC, article_id
    ))::INT AS rank,
    article_id, title, probability
FROM scored
WHERE has_signal
QUALIFY rank <= 10
