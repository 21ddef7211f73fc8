-- DuckDB's lower() lacks two of Unicode's rules: the dotted capital I and the final sigma.
SELECT *, trim(regexp_replace(step_5, '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g')) AS cleaned
FROM (SELECT *, regexp_replace(step_4, '\p{Nd}+', '', 'g') AS step_5
FROM (SELECT *, regexp_replace(step_3, '[^\p{L}\p{N}_\t-\r\x1c-\x1f\x{85}\p{Z}]', ' ', 'g') AS step_4
FROM (SELECT *, regexp_replace(step_2, '<[^>]+>', '', 'g') AS step_3
FROM (SELECT *, regexp_replace(step_1, '(http|www)[^\t-\r\x1c-\x1f\x{85}\p{Z}]+', '', 'g') AS step_2
FROM (SELECT *, lower(regexp_replace(replace(step_0, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS step_1
FROM (SELECT *, coalesce(text, '') AS step_0 FROM texts))))))
