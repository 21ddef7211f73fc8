-- uses: page_versions as texts, bags
SELECT *,
    CASE WHEN df_after >= 5
        THEN ln(((SELECT count(*) FROM corpus WHERE side = 'after') + 1) / (df_after + 1))
    END AS idf_after
FROM (
    SELECT term,
        sum(if(side = 'before', tf, 0))::BIGINT AS tf_before, count(*) FILTER (side = 'before') AS df_before,
        sum(if(side = 'after', tf, 0))::BIGINT AS tf_after, count(*) FILTER (side = 'after') AS df_after
    FROM bags JOIN corpus USING (id)
    GROUP BY term
)
