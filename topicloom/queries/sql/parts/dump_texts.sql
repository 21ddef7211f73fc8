-- uses: dump_fields
SELECT
    record_id AS id,
    try_cast(regexp_extract(fields[1], '^[+-]?[0-9]+$') AS BIGINT) AS page_id,
    try_cast(regexp_extract(fields[2], '^[+-]?[0-9]+$') AS BIGINT) AS revision,
    try_cast(regexp_extract(fields[3], '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$') AS TIMESTAMP) AS updated_at,
    fields[4] AS url,
    fields[5] AS title,
    fields[6] AS text
FROM dump_fields
WHERE raw_record <> ''
