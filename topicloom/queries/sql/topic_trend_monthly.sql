-- uses: article_texts as texts, current_model as models, topic_shares
SELECT strftime(first_day, '%Y-%m') AS month, topic_id, n AS n_articles, mass / n AS share,
    sum(mass) OVER recent / sum(n) OVER recent AS trailing_share
FROM (
    SELECT date_trunc('month', created_at AT TIME ZONE 'UTC') AS first_day, topic_id,
        count(*) AS n, sum(p) AS mass
    FROM topic_shares
    WHERE has_signal AND created_at IS NOT NULL
    GROUP BY ALL
)
WINDOW recent AS (PARTITION BY topic_id ORDER BY first_day RANGE INTERVAL 2 MONTH PRECEDING)
