-- uses: article_texts as texts, stop_word_hits
SELECT lang, sum(n)::BIGINT AS n_lines, count(*) AS n_words,
    count(*) FILTER (n_removed = 0) AS n_unused, sum(n_removed)::BIGINT AS n_removed
FROM (
    SELECT lang, word, count(*) AS n FROM stop_words WHERE lang IN ('id', 'en')
    GROUP BY word, ROLLUP (lang)
) JOIN stop_word_hits USING (word)
GROUP BY lang
