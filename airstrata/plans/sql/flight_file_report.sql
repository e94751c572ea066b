-- uses: check_field_types
WITH expected AS (
    SELECT DISTINCT file_name[:-6] || unnest(range(1, 7)) || '.csv' AS file_name
    FROM flight_lines
    WHERE regexp_matches(file_name, '-2024-0[1-6]\.csv$')
), sizes AS (
    SELECT file_name, count(*) - 1 AS lines FROM flight_lines GROUP BY ALL
), faults AS (
    SELECT file_name, count(DISTINCT line_no) AS bad, min(line_no) AS first_bad_line
    FROM check_field_types
    WHERE table_name = 'flight_lines'
    GROUP BY ALL
)
SELECT file_name,
    CASE WHEN lines IS NULL THEN 'missing' WHEN bad > 0 THEN 'rejected' ELSE 'loaded' END AS status,
    coalesce(lines, 0) AS records, coalesce(bad, 0) AS bad_lines, first_bad_line,
    if(status = 'loaded', lines, 0) AS loaded_rows
FROM expected LEFT JOIN sizes USING (file_name) LEFT JOIN faults USING (file_name)
