-- uses: edit_texts as texts, bags
SELECT term, sum(tf)::BIGINT AS tf, count(*) AS df, min(edited_at AT TIME ZONE 'UTC')::DATE AS first_day
FROM bags JOIN corpus USING (id)
WHERE term NOT IN (SELECT term FROM saved_vocab WHERE model_name = 'current')
GROUP BY term
HAVING count(*) >= 5
