-- uses: both_facts
SELECT origin_airport_dk, date_trunc('month', scheduled_dep_tm)::DATE AS scheduled_month,
    carrier_code, count(*) FILTER (fact = 'completed') AS completed,
    count(*) FILTER (fact = 'cancelled') AS cancelled,
    count(*) FILTER (cancellation_reason = 'Carrier') AS by_carrier,
    count(*) FILTER (cancellation_reason = 'Weather') AS by_weather,
    count(*) FILTER (cancellation_reason = 'National Air System') AS by_air_system,
    count(*) FILTER (cancellation_reason = 'Security') AS by_security,
    count(*) FILTER (cancellation_reason = 'Unknown') AS by_unknown,
    cancelled / (completed + cancelled) AS cancellation_rate
FROM both_facts
WHERE scheduled_dep_tm IS NOT NULL
GROUP BY 1, 2, 3
