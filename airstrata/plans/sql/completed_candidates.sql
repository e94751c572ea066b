-- uses: fact_candidates
SELECT legacy_minutes, reason, carrier_flight_num, flight_date,
    times[1] AT TIME ZONE 'UTC' AS scheduled_dep_tm, times[2] AT TIME ZONE 'UTC' AS actual_dep_tm,
    origin_airport_dk, dest_airport_dk, carrier_code, distance_miles, dep_delay_min, arr_delay_min,
    coalesce(carrier_delay_min, 0) AS carrier_delay_min,
    coalesce(weather_delay_min, 0) AS weather_delay_min,
    coalesce(nas_delay_min, 0) AS nas_delay_min,
    coalesce(security_delay_min, 0) AS security_delay_min,
    coalesce(late_aircraft_delay_min, 0) AS late_aircraft_min,
    times[3] AT TIME ZONE 'UTC' AS wheels_off_tm, times[4] AT TIME ZONE 'UTC' AS wheels_on_tm
FROM fact_candidates
WHERE NOT cancelled_flag
