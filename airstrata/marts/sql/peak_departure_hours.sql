-- uses: timed_flights
WITH spans AS (
    SELECT origin_airport_dk, scheduled_dep, count(*) OVER (
        PARTITION BY origin_airport_dk ORDER BY scheduled_dep
        RANGE BETWEEN CURRENT ROW AND INTERVAL 59 MINUTE FOLLOWING
    ) AS in_span
    FROM timed_flights
    WHERE origin_airport_dk IS NOT NULL AND scheduled_dep IS NOT NULL
)
SELECT origin_airport_dk, scheduled_dep::DATE AS departure_date, count(*) AS departures,
    first(scheduled_dep ORDER BY in_span DESC, scheduled_dep) AS peak_start,
    max(in_span) AS peak_departures
FROM spans
GROUP BY ALL
