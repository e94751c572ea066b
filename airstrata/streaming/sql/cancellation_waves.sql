-- uses: timed_flights
WITH marked AS (
    SELECT *, count(*) OVER (
        PARTITION BY origin_airport_dk ORDER BY scheduled_dep
        RANGE BETWEEN INTERVAL 120 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING
    ) = 0 AS opens
    FROM timed_flights
    WHERE cancelled_flag AND origin_airport_dk IS NOT NULL AND scheduled_dep IS NOT NULL
), assigned AS (
    SELECT *, max(scheduled_dep) FILTER (opens)
        OVER (PARTITION BY origin_airport_dk ORDER BY scheduled_dep) AS wave_start
    FROM marked
)
SELECT origin_airport_dk, wave_start, max(scheduled_dep) AS wave_end, count(*) AS cancelled,
    count(*) FILTER (rtrim(cancellation_code, ' ') = 'B') AS weather_cancelled
FROM assigned
GROUP BY ALL
