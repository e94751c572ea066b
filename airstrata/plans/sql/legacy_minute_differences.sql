-- uses: stage_flights
WITH clocks AS (
    SELECT origin_airport_dk, cancelled_flag,
        unnest(['scheduled_dep_tm', 'actual_dep_tm', 'wheels_off_tm', 'wheels_on_tm']) AS clock,
        unnest([scheduled_dep_tm, actual_dep_tm, wheels_off_tm, wheels_on_tm]) AS reading
    FROM stage_flights
    WHERE origin_airport_dk IN ('JAC', 'LAR', 'GCC', 'RIW')
)
SELECT origin_airport_dk, cancelled_flag, clock, count(*) AS times,
    count(*) FILTER (reading % 100 BETWEEN 1 AND 9) AS early_times,
    sum(if(reading % 100 < 10, reading % 100, 0))::BIGINT AS minutes_lost
FROM clocks
WHERE reading BETWEEN 0 AND 2400 AND reading % 100 < 60
    AND (clock = 'scheduled_dep_tm' OR NOT cancelled_flag)
GROUP BY ALL
