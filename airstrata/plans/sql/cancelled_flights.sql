-- uses: fact_candidates
SELECT carrier_flight_num, times[1] AS scheduled_dep_tm, origin_airport_dk, dest_airport_dk,
    carrier_code, rtrim(cancellation_code, ' ') AS cancellation_code,
    CASE rtrim(cancellation_code, ' ')
        WHEN 'A' THEN 'Carrier'
        WHEN 'B' THEN 'Weather'
        WHEN 'C' THEN 'National Air System'
        WHEN 'D' THEN 'Security'
        ELSE 'Unknown'
    END AS cancellation_reason
FROM fact_candidates
WHERE cancelled_flag AND NOT legacy_minutes AND reason IS NULL
