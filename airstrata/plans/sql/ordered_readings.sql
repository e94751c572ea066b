-- uses: inspected_readings
SELECT * EXCLUDE (reason), row_number() OVER in_time AS position,
    lead(local_time, 1, TIMESTAMP '5999-01-01') OVER in_time - INTERVAL 1 MILLISECOND AS valid_to
FROM inspected_readings
WHERE reason IS NULL
WINDOW in_time AS (
    PARTITION BY station
    ORDER BY local_time, air_temperature, pressure_ground, pressure_sea, humidity, mean_wind,
        wind_speed, wind_speed_10_m, description_rain, descr_vision, horiz_vision
)
