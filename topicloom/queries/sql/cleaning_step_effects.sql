-- uses: article_texts as texts, cleaned_texts
SELECT step, position::INT AS position,
    count(*) FILTER (earlier <> later) AS n_changed,
    sum(length(earlier))::BIGINT AS chars_before,
    sum(length(later))::BIGINT AS chars_after
FROM (
    SELECT
        unnest([
            'lower_case', 'strip_urls', 'strip_tags',
            'strip_punctuation', 'strip_digits', 'collapse_white_space'
        ]) AS step,
        unnest(generate_series(1, 6)) AS position,
        unnest([step_0, step_1, step_2, step_3, step_4, step_5]) AS earlier,
        unnest([step_1, step_2, step_3, step_4, step_5, cleaned]) AS later
    FROM cleaned_texts
)
GROUP BY ALL
