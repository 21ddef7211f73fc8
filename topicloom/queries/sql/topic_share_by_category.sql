-- uses: article_texts as texts, current_model as models, topic_shares
SELECT category, topic_id, count(*) AS n_articles, avg(p) AS mean_probability,
    count(*) FILTER (dominant_topic = topic_id) AS n_dominant
FROM topic_shares
WHERE has_signal
GROUP BY ALL
