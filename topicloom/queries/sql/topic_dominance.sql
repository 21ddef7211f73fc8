-- uses: article_texts as texts, current_model as models, scored
SELECT dominant_topic AS topic_id, (row_number() OVER (ORDER BY dominant_topic))::INT AS position,
    count(*) AS n_articles, count(*) FILTER (NOT has_signal) AS n_no_signal,
    count(*) / (SELECT count(*) FROM scored) AS share
FROM scored
GROUP BY dominant_topic
