-- uses: dump_texts
SELECT page_id AS id, revision, updated_at, url, title, text FROM dump_texts
