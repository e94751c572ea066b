-- uses: inspected_flights
SELECT carrier_flight_num, flight_date,
    try_cast(scheduled_dep_tm AS INT) AS scheduled_dep_tm,
    try_cast(actual_dep_tm AS INT) AS actual_dep_tm,
    origin_code AS origin_airport_dk, dest_code AS dest_airport_dk, carrier_code,
    try_cast(distance AS INT) AS distance_miles,
    try_cast(COLUMNS('_delay_min$') AS INT),
    try_cast(wheels_off_tm AS INT) AS wheels_off_tm,
    try_cast(wheels_on_tm AS INT) AS wheels_on_tm,
    cancelled_flg IS DISTINCT FROM 0 AS cancelled_flag, cancellation_code,
    [distance, *COLUMNS('_delay_min$')] AS unrounded,
    tail_num, scheduled_arr_tm, processed_dttm
FROM inspected_flights
WHERE fate = 'accepted'
