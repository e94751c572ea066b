-- uses: flight_reports
WITH compared AS (
    SELECT processed_dttm,
        date_diff('month', flight_date, processed_dttm AT TIME ZONE 'UTC') AS months_late,
        struct_pack(
            carrier_code, dest_airport_dk, cancelled_flag, cancellation_code, dep_delay_min,
            arr_delay_min
        ) AS report,
        lag(report) OVER (
            PARTITION BY carrier_flight_num, flight_date, scheduled_dep_tm, origin_airport_dk
            ORDER BY processed_dttm
        ) AS earlier
    FROM flight_reports
)
SELECT processed_dttm, count(*) FILTER (earlier IS NULL) AS new_keys,
    count(*) FILTER (earlier IS NULL AND months_late >= 2) AS late_keys,
    count(earlier) FILTER (earlier IS DISTINCT FROM report) AS changed_keys,
    count(earlier) FILTER (earlier IS NOT DISTINCT FROM report) AS unchanged_keys
FROM compared
GROUP BY ALL
