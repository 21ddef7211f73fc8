-- uses: article_texts as texts, every_model as models, scored
WITH topics AS (SELECT model_name, id, if(has_signal, dominant_topic, -1) AS topic FROM scored)
SELECT a.topic AS previous_topic, b.topic AS current_topic, count(*) AS n_articles,
    count(*) / sum(count(*)) OVER (PARTITION BY a.topic) AS share
FROM topics AS a JOIN topics AS b USING (id)
WHERE a.model_name = 'previous' AND b.model_name = 'current'
GROUP BY a.topic, b.topic
