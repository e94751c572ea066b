-- uses: fact_candidates
SELECT reason, cancelled_flag, carrier_code, carrier_flight_num, flight_date, scheduled_dep_tm,
    origin_airport_dk, count(*) AS candidates
FROM fact_candidates
WHERE NOT legacy_minutes AND reason IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7, staged_row
