-- uses: article_texts as texts, current_model as models, topic_shares
SELECT creator_id, count(*) AS n_articles, topic_id AS main_topic, avg(p) AS main_share,
    -sum(avg(p) * ln(avg(p))) OVER (PARTITION BY creator_id) AS entropy,
    sum(p) / sum(sum(p)) OVER (PARTITION BY topic_id) AS topic_ownership
FROM topic_shares
WHERE has_signal
GROUP BY creator_id, topic_id
QUALIFY row_number() OVER (PARTITION BY creator_id ORDER BY avg(p) DESC, topic_id) = 1
