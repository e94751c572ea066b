-- uses: flight_reports
SELECT * EXCLUDE (processed_dttm), min(processed_dttm) OVER flight AS first_loaded,
    processed_dttm AS last_loaded
FROM flight_reports
WINDOW flight AS (PARTITION BY carrier_flight_num, flight_date, scheduled_dep_tm, origin_airport_dk)
QUALIFY processed_dttm = max(processed_dttm) OVER flight
