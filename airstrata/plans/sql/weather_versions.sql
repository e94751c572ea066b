-- uses: ordered_readings
SELECT
    md5(array_to_string([
        coalesce('"' || replace(text, '"', '""') || '"', '') FOR text IN [
            station, local_time::TEXT, air_temperature::TEXT, pressure_ground::TEXT,
            pressure_sea::TEXT, humidity::TEXT, mean_wind, wind_speed::TEXT, wind_speed_10_m,
            description_rain, descr_vision, horiz_vision::TEXT, valid_to::TEXT
        ]
    ], ',')) AS hash_key,
    station AS airport_rk, round(air_temperature)::INT AS air_temperature,
    pressure_ground::DECIMAL(7, 2) AS pressure_ground, pressure_sea::DECIMAL(7, 2) AS pressure_sea,
    humidity, mean_wind, wind_speed, try_cast(wind_speed_10_m AS INT) AS wind_speed_10_m,
    description_rain, descr_vision, round(horiz_vision)::INT AS horiz_vision,
    local_time AS effective_from_dttm, valid_to AS effective_to_dttm,
    valid_to > '5998-01-01' AS is_current_flg, false AS is_deleted_flg
FROM ordered_readings
