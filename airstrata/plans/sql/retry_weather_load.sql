-- uses: loaded_weather_records
SELECT file_name, station, if(station IN ('KGCC', 'KJAC'), 1, 2) AS attempt, count(*) AS row_count
FROM loaded_weather_records
GROUP BY ALL
