-- uses: timed_flights
WITH left_gate AS (
    SELECT *, scheduled_dep + to_minutes(dep_delay_min) AS departed,
        departed::DATE + to_hours(wheels_off_tm // 100 % 24) + to_minutes(wheels_off_tm % 100)
            AS same_day
    FROM timed_flights
    WHERE NOT cancelled_flag AND dep_delay_min IS NOT NULL AND scheduled_dep IS NOT NULL
        AND wheels_off_tm BETWEEN 0 AND 2400 AND wheels_off_tm % 100 < 60
)
SELECT carrier_code, carrier_flight_num, origin_airport_dk, scheduled_dep, departed,
    if(same_day >= departed, same_day, same_day + INTERVAL 1 DAY) AS took_off,
    date_diff('minute', departed, took_off)::INT AS taxi_out_min,
    (took_off::DATE - flight_date)::INT AS day_shift
FROM left_gate
