-- uses: source_records
WITH declared AS (
    SELECT table_name, unnest(field_nos) AS field_no, data_type
    FROM (VALUES
        ('flight_lines', [1, 2], 'int'),
        ('flight_lines', [13, 14, 19, 20, 21, 23, 24, 25, 26, 27, 28, 29, 30], 'double'),
        ('airport_lines', [1], 'bigint'),
        ('airport_lines', [5, 6], 'decimal(10,6)'),
        ('airport_lines', [7], 'int'),
        ('weather_lines', [2, 12, 13], 'decimal(4,1)'),
        ('weather_lines', [3, 4], 'decimal(5,1)'),
        ('weather_lines', [5, 7], 'int')
    ) AS types(table_name, field_nos, data_type)
), numbers AS (
    SELECT table_name, file_name, line_no, field_no, data_type, f[field_no] AS field_text
    FROM source_records JOIN declared USING (table_name)
    WHERE well_formed AND f[field_no] IS NOT NULL
)
SELECT table_name, file_name, line_no, 0 AS field_no, NULL::VARCHAR AS field_text
FROM source_records
WHERE NOT well_formed
UNION ALL
SELECT table_name, file_name, line_no, field_no, field_text
FROM numbers
WHERE NOT regexp_full_match(field_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
    OR (data_type LIKE '%int' AND NOT regexp_full_match(field_text, ' *[+-]?\d+ *'))
    OR CASE data_type
        WHEN 'int' THEN try_cast(field_text AS INT) IS NULL
        WHEN 'bigint' THEN try_cast(field_text AS BIGINT) IS NULL
        WHEN 'double' THEN isfinite(try_cast(field_text AS DOUBLE)) IS NOT TRUE
        WHEN 'decimal(4,1)' THEN try_cast(field_text AS DECIMAL(4, 1)) IS NULL
        WHEN 'decimal(5,1)' THEN try_cast(field_text AS DECIMAL(5, 1)) IS NULL
        WHEN 'decimal(10,6)' THEN try_cast(field_text AS DECIMAL(10, 6)) IS NULL
    END
