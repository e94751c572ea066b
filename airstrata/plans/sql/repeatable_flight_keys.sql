-- uses: stage_flights
SELECT carrier_flight_num, flight_date, scheduled_dep_tm, origin_airport_dk, count(*) AS row_count,
    md5(array_to_string([
        coalesce('"' || replace(text, '"', '""') || '"', '') FOR text IN [
            carrier_flight_num, flight_date::TEXT, scheduled_dep_tm::TEXT, origin_airport_dk
        ]
    ], ',')) AS flight_key
FROM stage_flights
GROUP BY 1, 2, 3, 4
