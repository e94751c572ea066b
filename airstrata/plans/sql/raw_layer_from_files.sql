-- uses: load_raw_flights, load_raw_airports, load_raw_weather
WITH ods_flights AS MATERIALIZED (SELECT *, now() AS processed_dttm FROM load_raw_flights),
    ods_airports AS MATERIALIZED (SELECT * FROM load_raw_airports),
    ods_weather AS MATERIALIZED (SELECT *, now() AS processed_dttm FROM load_raw_weather)
SELECT * FROM ($statement)
