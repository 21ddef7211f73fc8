-- uses: article_texts as texts, current_model as models, topic_shares
WITH present AS (
    SELECT id, topic_id, count(*) OVER (PARTITION BY topic_id) AS n FROM topic_shares WHERE p >= 0.1
)
SELECT a.topic_id AS topic_a, b.topic_id AS topic_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(*) FROM scored WHERE has_signal) / (a.n * b.n) AS lift
FROM present AS a JOIN present AS b USING (id)
WHERE a.topic_id < b.topic_id
GROUP BY a.topic_id, b.topic_id, a.n, b.n
