-- uses: check_field_types
WITH sizes AS (
    SELECT file_name, count(*) - 1 AS records FROM weather_lines GROUP BY ALL
), faults AS (
    SELECT file_name, count(DISTINCT line_no) AS bad, min(line_no) AS first_bad_line
    FROM check_field_types
    WHERE table_name = 'weather_lines'
    GROUP BY ALL
), judged AS (
    SELECT *, count(bad) OVER (PARTITION BY regexp_replace(file_name, '[^/]*$', '')) > 0 AS failed
    FROM sizes LEFT JOIN faults USING (file_name)
)
SELECT file_name, if(failed, 'rejected', 'loaded') AS status, records,
    coalesce(bad, 0) AS bad_lines, first_bad_line, if(failed, 0, records) AS loaded_rows
FROM judged
