-- uses: stage_flights
WITH days AS (
    SELECT origin_airport_dk, flight_date, count(*) AS flights,
        count(*) FILTER (cancelled_flag) AS cancelled,
        count(*) FILTER (NOT cancelled_flag AND dep_delay_min >= 15) AS delayed,
        avg(dep_delay_min) FILTER (NOT cancelled_flag) AS mean_dep_delay
    FROM stage_flights
    WHERE origin_airport_dk IS NOT NULL
    GROUP BY ALL
)
SELECT *, (
    SELECT avg(dep_delay_min)
    FROM stage_flights AS flight
    WHERE flight.origin_airport_dk = days.origin_airport_dk AND NOT cancelled_flag
        AND flight.flight_date BETWEEN days.flight_date - 6 AND days.flight_date
) AS mean_dep_delay_7d
FROM days
