-- uses: versions_in_force
WITH packed AS (
    SELECT *, struct_pack(
        air_temperature, pressure_ground, pressure_sea, humidity, mean_wind, wind_speed,
        wind_speed_10_m, description_rain, descr_vision, horiz_vision
    ) AS measures
    FROM versions_in_force
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY airport_rk ORDER BY effective_from_dttm)
        - row_number() OVER (PARTITION BY airport_rk, measures ORDER BY effective_from_dttm) AS run
    FROM packed
), runs AS (
    SELECT airport_rk, min(effective_from_dttm) AS effective_from_dttm,
        strftime(max(effective_to_dttm), '%Y-%m-%d %H:%M:%S.%f') AS effective_to_dttm,
        bool_or(is_current_flg) AS is_current_flg, count(*) AS merged_versions, measures
    FROM numbered
    GROUP BY airport_rk, measures, run
)
SELECT * EXCLUDE (measures), measures.* FROM runs
