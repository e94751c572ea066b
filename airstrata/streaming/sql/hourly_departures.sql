-- uses: timed_flights
SELECT origin_airport_dk, date_trunc('hour', scheduled_dep) AS hour_start, count(*) AS flights,
    count(*) FILTER (cancelled_flag) AS cancelled,
    count(*) FILTER (NOT cancelled_flag AND dep_delay_min >= 15) AS delayed,
    sum(if(NOT cancelled_flag AND dep_delay_min > 0, dep_delay_min, 0))::BIGINT AS delay_minutes
FROM timed_flights
WHERE origin_airport_dk IS NOT NULL AND scheduled_dep IS NOT NULL
GROUP BY ALL
