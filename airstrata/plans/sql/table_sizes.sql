-- uses: stage_weather, weather_versions, completed_flights, cancelled_flights
SELECT table_name, row_count, if(is_keyed, row_count, NULL) AS distinct_keys,
    if(is_keyed, least(row_count, 1), NULL) AS load_times
FROM (
    SELECT 'ods.flights', count(*), false FROM ods_flights
    UNION ALL SELECT 'ods.airports_data', count(*), false FROM ods_airports
    UNION ALL SELECT 'ods.weather', count(*), false FROM ods_weather
    UNION ALL SELECT 'stg.flights', count(*), true FROM stage_flights
    UNION ALL SELECT 'stg.airports_data', count(*), false FROM stage_airports
    UNION ALL SELECT 'stg.weather', count(*), false FROM stage_weather
    UNION ALL SELECT 'dds_dict.dict_airports', count(*), false FROM stage_airports
    UNION ALL SELECT 'dds.h2_weather', count(*), true FROM weather_versions
    UNION ALL SELECT 'dds.completed_flights', count(*), true FROM completed_flights
    UNION ALL SELECT 'dds.cancelled_flights', count(*), true FROM cancelled_flights
) AS sizes(table_name, row_count, is_keyed)
