-- uses: source_records, check_field_types
SELECT file_name, regexp_replace(file_name, '^.*/|\.csv$', '', 'g') AS station, f[1] AS local_time,
    f[2]::DECIMAL(4, 1) AS t, f[3]::DECIMAL(5, 1) AS p0, f[4]::DECIMAL(5, 1) AS p, f[5]::INT AS u,
    f[6] AS dd, f[7]::INT AS ff, f[8] AS ff10, f[9] AS ww, f[10] AS w_w_, f[11] AS c,
    f[12]::DECIMAL(4, 1) AS vv, f[13]::DECIMAL(4, 1) AS td, f[14] AS col14
FROM source_records
WHERE table_name = 'weather_lines' AND regexp_replace(file_name, '[^/]*$', '') NOT IN (
    SELECT regexp_replace(file_name, '[^/]*$', '')
    FROM check_field_types
    WHERE table_name = 'weather_lines'
)
