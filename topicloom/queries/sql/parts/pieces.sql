-- uses: cleaned_texts, stop_list
SELECT *,
    CASE
        WHEN length(word) < 3 THEN 'too_short'
        WHEN length(word) > 20 THEN 'too_long'
        WHEN word IN (SELECT word FROM stop_list) THEN 'stop_word'
        ELSE 'kept'
    END AS outcome
FROM (
    SELECT id, length_ok, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (
        SELECT id, length(text) BETWEEN 100 AND 50000 AS length_ok, string_split(cleaned, ' ') AS words
        FROM cleaned_texts
    )
)
WHERE word <> ''
