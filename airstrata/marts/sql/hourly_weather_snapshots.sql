-- uses: versions_in_force
SELECT airport_rk, snapshot_time,
    date_diff('second', effective_from_dttm, snapshot_time) AS age_seconds,
    air_temperature, humidity, wind_speed, description_rain, horiz_vision
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 HOUR) AS hours(snapshot_time)
JOIN versions_in_force ON snapshot_time BETWEEN effective_from_dttm AND effective_to_dttm
WHERE age_seconds <= 6 * 3600
