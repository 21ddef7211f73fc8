-- uses: bags
SELECT term, sum(tf)::BIGINT AS tf, count(*) AS df FROM bags GROUP BY term
