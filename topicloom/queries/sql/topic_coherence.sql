-- uses: article_texts as texts, bags, topic_terms
WITH holders AS (
    SELECT model_name, topic_id, rank, coalesce(list(id) FILTER (id IS NOT NULL), []) AS ids
    FROM topic_terms LEFT JOIN bags USING (term)
    WHERE rank <= 15
    GROUP BY ALL
), pairs AS (
    SELECT model_name, topic_id, count(*) AS n,
        avg(ln((len(list_intersect(a.ids, b.ids)) + 1) / len(a.ids))) AS coherence
    FROM holders AS a JOIN holders AS b USING (model_name, topic_id)
    WHERE a.rank < b.rank AND len(a.ids) > 0
    GROUP BY ALL
)
SELECT model_name, topic_id, coalesce(n, 0)::INT AS n_pairs, coherence,
    (count(*) FILTER (len(ids) = 0))::INT AS n_absent
FROM holders LEFT JOIN pairs USING (model_name, topic_id)
GROUP BY ALL
