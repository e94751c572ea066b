-- uses: stage_flights
WITH routes AS (
    SELECT origin_airport_dk, dest_airport_dk, count(*) AS flights,
        list(arr_delay_min ORDER BY arr_delay_min) AS delays
    FROM stage_flights
    WHERE NOT cancelled_flag AND origin_airport_dk IS NOT NULL AND dest_airport_dk IS NOT NULL
        AND arr_delay_min IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (delays), delays[(50 * flights + 99) // 100] AS p50_delay,
    delays[(90 * flights + 99) // 100] AS p90_delay, delays[(99 * flights + 99) // 100] AS p99_delay
FROM routes
