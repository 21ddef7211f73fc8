-- uses: scored
SELECT article_id, 'D' || (row_number() OVER (ORDER BY article_id) - 1) AS label, mixture
FROM scored
ORDER BY article_id
LIMIT 20
