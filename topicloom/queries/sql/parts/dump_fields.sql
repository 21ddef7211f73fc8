-- The unquoted fields of each record; empty ones are null.
SELECT *, [
    nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
    FOR field IN regexp_extract_all(raw_record || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
] AS fields
FROM dump_records
