-- uses: weather_versions
SELECT *, effective_to_dttm + INTERVAL 1 MILLISECOND AS next_start
FROM weather_versions
WHERE effective_to_dttm >= effective_from_dttm
