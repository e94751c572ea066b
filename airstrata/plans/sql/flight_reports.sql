-- uses: converted_flights
SELECT carrier_flight_num, flight_date, scheduled_dep_tm, origin_airport_dk, carrier_code,
    dest_airport_dk, cancelled_flag, cancellation_code, dep_delay_min, arr_delay_min, processed_dttm
FROM converted_flights
WHERE carrier_flight_num IS NOT NULL AND scheduled_dep_tm IS NOT NULL
    AND origin_airport_dk IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY carrier_flight_num, flight_date, scheduled_dep_tm, origin_airport_dk,
        processed_dttm
    ORDER BY carrier_code, dest_airport_dk, cancelled_flag, cancellation_code, dep_delay_min,
        arr_delay_min
) = 1
