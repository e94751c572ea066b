-- uses: check_field_types
WITH stations AS (
    SELECT unnest(['KGCC', 'KJAC', 'KLAR', 'KRIW']) AS station
    UNION
    SELECT icao_code FROM ods_airports
    WHERE scheduled_service = 'yes' AND regexp_full_match(icao_code, '[A-Z]{4}')
), files AS (
    SELECT file_name, count(*) - 1 AS records, file_name IN (
        SELECT file_name FROM check_field_types WHERE table_name = 'weather_lines'
    ) AS is_bad
    FROM weather_lines
    GROUP BY file_name
), listed AS (
    SELECT station, coalesce(min(file_name), 'weather/' || station || '.csv') AS file_name
    FROM stations LEFT JOIN files ON right(file_name, 9) = '/' || station || '.csv'
    GROUP BY station
)
SELECT file_name, station,
    CASE
        WHEN station IS NULL THEN 'unlisted'
        WHEN records IS NULL THEN 'missing'
        WHEN is_bad THEN 'rejected'
        ELSE 'loaded'
    END AS status,
    if(status = 'loaded', records, 0) AS stored_rows
FROM listed FULL JOIN files USING (file_name)
