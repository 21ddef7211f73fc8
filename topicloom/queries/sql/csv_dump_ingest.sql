-- uses: dump_texts
SELECT file_name,
    CASE
        WHEN coalesce(raw_record, '') = '' THEN 'blank'
        WHEN NOT regexp_full_match(raw_record || ',', '(("([^"]|"")*"|[^",\r\n]*),)+') THEN 'bad_quoting'
        WHEN len(fields) < 6 THEN 'too_few_fields'
        WHEN len(fields) > 6 THEN 'too_many_fields'
        WHEN page_id IS NULL THEN 'bad_id'
        WHEN text IS NULL THEN 'no_text'
        WHEN length(text) < 100 THEN 'too_short'
        WHEN length(text) > 50000 THEN 'too_long'
        ELSE 'accepted'
    END AS status,
    count(*) AS n_records, min(record_id) AS first_record_id
FROM dump_fields LEFT JOIN dump_texts ON id = record_id
GROUP BY ALL
