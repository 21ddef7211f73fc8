-- uses: corpus
SELECT id, term, count(*) AS tf FROM (SELECT id, unnest(tokens) AS term FROM corpus) GROUP BY ALL
