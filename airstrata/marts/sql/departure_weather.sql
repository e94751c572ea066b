-- uses: timed_flights, stage_airports, versions_in_force
WITH stations AS (SELECT iata_code, min(icao_code) AS station FROM stage_airports GROUP BY ALL)
SELECT carrier_code, carrier_flight_num, flight_date, scheduled_dep, origin_airport_dk,
    dest_airport_dk, distance_miles, cancelled_flag, cancellation_code, dep_delay_min,
    arr_delay_min, station, effective_from_dttm, air_temperature, humidity, wind_speed,
    description_rain, horiz_vision
FROM timed_flights
LEFT JOIN stations ON iata_code = origin_airport_dk
LEFT JOIN versions_in_force
    ON airport_rk = station AND scheduled_dep BETWEEN effective_from_dttm AND effective_to_dttm
