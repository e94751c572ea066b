-- uses: converted_flights
SELECT * EXCLUDE (unrounded)
FROM (
    SELECT DISTINCT * EXCLUDE (tail_num, scheduled_arr_tm, processed_dttm)
    FROM converted_flights
    WHERE month(flight_date) = 3 OR processed_dttm < TIMESTAMPTZ '2024-05-01 00:00:00+00'
)
