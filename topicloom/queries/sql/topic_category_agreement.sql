-- uses: article_texts as texts, every_model as models, scored
WITH shares AS (
    SELECT model_name, dominant_topic,
        count(*) OVER (PARTITION BY model_name) AS n,
        count(*) OVER (PARTITION BY model_name, dominant_topic) / n AS of_topic,
        count(*) OVER (PARTITION BY model_name, category) / n AS of_category,
        count(*) OVER (PARTITION BY model_name, dominant_topic, category) / n AS of_both
    FROM scored
    WHERE has_signal AND category IS NOT NULL
), topics AS (
    SELECT model_name, count(*) AS n, max(of_both) AS commonest,
        sum(ln(of_both / (of_topic * of_category))) AS information,
        -sum(ln(of_topic) + ln(of_category)) / 2 AS mean_entropy
    FROM shares
    GROUP BY model_name, dominant_topic
)
SELECT model_name, coalesce(sum(n), 0)::BIGINT AS n_articles, sum(commonest) AS purity,
    sum(information) / nullif(sum(mean_entropy), 0) AS nmi
FROM models LEFT JOIN topics USING (model_name)
GROUP BY model_name
