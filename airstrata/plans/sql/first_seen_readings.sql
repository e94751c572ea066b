-- uses: inspected_weather
SELECT station, parsed_time AS local_time, t AS air_temperature, p0 AS pressure_ground,
    p AS pressure_sea, u AS humidity, dd AS mean_wind, ff AS wind_speed, ff10 AS wind_speed_10_m,
    ww AS description_rain, c AS descr_vision, vv AS horiz_vision, min(processed_dttm) AS first_seen
FROM inspected_weather
WHERE inspected_weather.local_time IS NULL OR parsed_time IS NOT NULL
GROUP BY ALL
