-- uses: timed_flights
SELECT carrier_flight_num, origin_airport_dk, flight_date, scheduled_dep_tm,
    CASE WHEN scheduled_dep IS NOT NULL
        THEN printf('%02d:%02d', scheduled_dep_tm // 100, scheduled_dep_tm % 100)
    END AS clock_text,
    scheduled_dep AS scheduled_local,
    (scheduled_dep + to_hours(if(scheduled_dep < '2024-03-10 03:00:00', 7, 6)))
        AT TIME ZONE 'UTC' AS scheduled_instant
FROM timed_flights
