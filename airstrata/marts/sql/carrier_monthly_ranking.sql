-- uses: timed_flights
WITH rates AS (
    SELECT flight_month, carrier_code, count(*) AS flights,
        count(*) FILTER (NOT cancelled_flag AND arr_delay_min < 15) AS on_time,
        on_time / flights AS on_time_rate
    FROM timed_flights
    WHERE carrier_code IS NOT NULL
    GROUP BY flight_month, carrier_code
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY flight_month ORDER BY on_time_rate DESC)::INT AS carrier_rank
    FROM rates
)
SELECT ranked.*, earlier.carrier_rank AS previous_rank
FROM ranked
LEFT JOIN ranked AS earlier ON earlier.carrier_code = ranked.carrier_code
    AND earlier.flight_month + INTERVAL 1 MONTH = ranked.flight_month
