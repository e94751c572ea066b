WITH limited(table_name, column_name, text_value, max_length) AS (
    SELECT 'ods_flights', 'carrier_flight_num', carrier_flight_num, 10 FROM ods_flights
    UNION ALL SELECT 'ods_flights', 'origin_code', origin_code, 10 FROM ods_flights
    UNION ALL SELECT 'ods_flights', 'dest_code', dest_code, 10 FROM ods_flights
    UNION ALL SELECT 'ods_flights', 'carrier_code', carrier_code, 5 FROM ods_flights
    UNION ALL SELECT 'ods_flights', 'cancellation_code', cancellation_code, 1 FROM ods_flights
    UNION ALL SELECT 'ods_weather', 'ww', ww, 100 FROM ods_weather
    UNION ALL SELECT 'ods_weather', 'c', c, 100 FROM ods_weather
)
SELECT table_name, column_name, text_value, length(rtrim(text_value, ' '))::INT AS text_length,
    max_length, count(*) AS row_count
FROM limited
WHERE text_length > max_length
GROUP BY ALL
