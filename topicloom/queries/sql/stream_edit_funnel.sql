-- uses: edit_texts as texts, tokenized
SELECT (edited_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n_edits,
    count(*) FILTER (received_at > edited_at + INTERVAL 24 HOUR) AS n_late,
    count(*) FILTER (edit_type = 'delete') AS n_deletes,
    count(*) FILTER (length_ok) AS n_length_ok,
    count(*) FILTER (length_ok AND len(tokens) >= 15) AS n_usable,
    100 * n_usable / n_edits AS retention_pct
FROM tokenized
GROUP BY day
