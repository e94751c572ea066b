-- uses: timed_flights
SELECT origin_airport_dk, flight_month,
    rank() OVER (
        PARTITION BY origin_airport_dk, flight_month ORDER BY dep_delay_min DESC
    )::INT AS delay_rank,
    dep_delay_min, carrier_code, carrier_flight_num, flight_date, scheduled_dep_tm, dest_airport_dk
FROM timed_flights
WHERE NOT cancelled_flag AND origin_airport_dk IS NOT NULL AND dep_delay_min > 0
QUALIFY delay_rank <= 10
