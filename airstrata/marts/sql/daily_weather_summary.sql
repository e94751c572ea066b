-- uses: versions_in_force
WITH shares AS (
    SELECT *, date_diff(
        'second',
        greatest(effective_from_dttm, midnight),
        least(next_start, midnight + INTERVAL 1 DAY)
    ) AS held
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-07-01', INTERVAL 1 DAY) AS days(midnight)
    JOIN versions_in_force
        ON effective_from_dttm < midnight + INTERVAL 1 DAY AND next_start > midnight
)
SELECT airport_rk, midnight::DATE AS weather_date, sum(held)::BIGINT AS covered_seconds,
    sum(if(description_rain IS NULL, 0, held))::BIGINT AS phenomenon_seconds,
    min(air_temperature) AS min_temperature, max(air_temperature) AS max_temperature,
    sum(air_temperature * held) / sum(held) FILTER (air_temperature IS NOT NULL) AS mean_temperature
FROM shares
GROUP BY ALL
