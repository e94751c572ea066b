-- uses: first_seen_readings
SELECT *,
    CASE
        WHEN local_time IS NULL THEN 'no_time'
        WHEN length(rtrim(description_rain, ' ')) > 100 OR length(rtrim(descr_vision, ' ')) > 100
            THEN 'too_long'
        WHEN trim(wind_speed_10_m, ' ') <> '' AND (
            NOT regexp_full_match(wind_speed_10_m, ' *[+-]?\d+ *')
            OR try_cast(wind_speed_10_m AS INT) IS NULL
        ) THEN 'bad_gust'
    END AS reason
FROM first_seen_readings
