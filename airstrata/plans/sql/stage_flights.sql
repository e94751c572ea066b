-- uses: converted_flights
SELECT * EXCLUDE (unrounded)
FROM (SELECT DISTINCT * EXCLUDE (tail_num, scheduled_arr_tm, processed_dttm) FROM converted_flights)
