-- uses: dump_fields
SELECT column_name, position::INT AS position,
    CASE
        WHEN n_values = 0 THEN 'string'
        WHEN n_whole = n_values THEN 'bigint'
        WHEN n_numeric = n_values THEN 'double'
        WHEN n_time = n_values THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    n_values, n_whole, n_numeric, n_time
FROM (
    SELECT column_name, position, count(field) AS n_values,
        count(try_cast(regexp_extract(field, '^[+-]?[0-9]+$') AS BIGINT)) AS n_whole,
        count(*) FILTER (regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) AS n_numeric,
        count(try_cast(regexp_extract(field, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$') AS TIMESTAMP)) AS n_time
    FROM (
        SELECT unnest(['id', 'revision', 'updated_at', 'url', 'title', 'text']) AS column_name,
            unnest(range(6)) AS position, unnest(fields[1:6]) AS field
        FROM dump_fields
    )
    GROUP BY ALL
)
