-- uses: weather_versions
SELECT airport_rk, effective_from_dttm, air_temperature, pressure_ground, pressure_sea, humidity,
    mean_wind, wind_speed, wind_speed_10_m, description_rain, descr_vision, horiz_vision
FROM weather_versions
WHERE effective_to_dttm = '5998-12-31 23:59:59.999'
