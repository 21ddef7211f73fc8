-- uses: bags, log_affinities
SELECT model_name, id, term, tf, tf * idf AS x, affinity
FROM bags JOIN saved_vocab USING (term) JOIN (
    SELECT model_name, term, list(exp(log_affinity) ORDER BY topic_id) AS affinity
    FROM log_affinities GROUP BY ALL
) USING (model_name, term)
