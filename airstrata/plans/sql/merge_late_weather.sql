-- uses: ordered_readings
WITH earlier AS (
    SELECT station, position,
        lead(local_time, 1, TIMESTAMP '5999-01-01') OVER (PARTITION BY station ORDER BY position)
            - INTERVAL 1 MILLISECOND AS old_valid_to
    FROM ordered_readings
    WHERE first_seen < TIMESTAMPTZ '2024-06-01 00:00:00+00'
)
SELECT station AS airport_rk, local_time AS effective_from_dttm,
    if(old_valid_to IS NULL, 'inserted', 'shortened') AS change_type,
    strftime(old_valid_to, '%Y-%m-%d %H:%M:%S.%f') AS old_effective_to_dttm,
    strftime(valid_to, '%Y-%m-%d %H:%M:%S.%f') AS effective_to_dttm,
    valid_to > '5998-01-01' AS is_current_flg,
    round(air_temperature)::INT AS air_temperature, round(horiz_vision)::INT AS horiz_vision
FROM ordered_readings LEFT JOIN earlier USING (station, position)
WHERE old_valid_to IS DISTINCT FROM valid_to
