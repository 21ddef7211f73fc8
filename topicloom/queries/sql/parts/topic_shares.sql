-- uses: scored
SELECT * EXCLUDE (mixture), (generate_subscripts(mixture, 1) - 1)::INT AS topic_id, unnest(mixture) AS p
FROM scored
