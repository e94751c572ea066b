-- uses: ordered_readings, inspected_weather
WITH still_delivered AS (
    SELECT row(station, parsed_time, t, p0, p, u, dd, ff, ff10, ww, c, vv) AS reading
    FROM inspected_weather
    WHERE processed_dttm < TIMESTAMPTZ '2024-05-01 00:00:00+00'
        OR processed_dttm >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
), staying AS (
    SELECT station, position,
        lead(local_time, 1, TIMESTAMP '5999-01-01') OVER (PARTITION BY station ORDER BY position)
            - INTERVAL 1 MILLISECOND AS new_valid_to
    FROM ordered_readings SEMI JOIN still_delivered ON reading IS NOT DISTINCT FROM row(
        station, local_time, air_temperature, pressure_ground, pressure_sea, humidity, mean_wind,
        wind_speed, wind_speed_10_m, description_rain, descr_vision, horiz_vision
    )
)
SELECT station AS airport_rk, local_time AS effective_from_dttm,
    if(new_valid_to IS NULL, 'removed', 'extended') AS change_type,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS old_effective_to_dttm,
    strftime(new_valid_to, '%Y-%m-%d %H:%M:%S.%f') AS effective_to_dttm,
    coalesce(new_valid_to > '5998-01-01', false) AS is_current_flg,
    round(air_temperature)::INT AS air_temperature, round(horiz_vision)::INT AS horiz_vision
FROM ordered_readings LEFT JOIN staying USING (station, position)
WHERE new_valid_to IS DISTINCT FROM valid_to
