-- uses: inspected_flights
SELECT fate AS reason, flight_dt, carrier_code, carrier_flight_num, origin_code, dest_code,
    scheduled_dep_tm, actual_dep_tm, wheels_off_tm, wheels_on_tm, processed_dttm
FROM inspected_flights
WHERE fate NOT IN ('accepted', 'dropped')
