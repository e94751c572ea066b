-- uses: completed_flights, cancelled_flights
SELECT 'completed' AS fact, carrier_flight_num,
    scheduled_dep_tm AT TIME ZONE 'UTC' AS scheduled_dep_tm, origin_airport_dk, dest_airport_dk,
    carrier_code, dep_delay_min, arr_delay_min, weather_delay_min
FROM completed_flights
UNION ALL BY NAME
SELECT 'cancelled' AS fact, * EXCLUDE (cancellation_code) FROM cancelled_flights
