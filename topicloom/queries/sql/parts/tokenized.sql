-- uses: pieces
SELECT texts.*, coalesce(tokens, []) AS tokens, length(text) BETWEEN 100 AND 50000 AS length_ok
FROM texts LEFT JOIN (
    SELECT id, list(word ORDER BY place) AS tokens FROM pieces WHERE outcome = 'kept' GROUP BY id
) USING (id)
