-- uses: page_texts as texts, cleaned_texts
SELECT page_id, step_3 AS stripped,
    len(regexp_extract_all(step_1, '(http|www)[^\t-\r\x1c-\x1f\x{85}\p{Z}]+'))::INT AS n_urls,
    len(regexp_extract_all(step_2, '<[^>]+>'))::INT AS n_tags
FROM cleaned_texts
