-- uses: weather_versions
SELECT * REPLACE (strftime(effective_to_dttm, '%Y-%m-%d %H:%M:%S.%f') AS effective_to_dttm)
FROM weather_versions
