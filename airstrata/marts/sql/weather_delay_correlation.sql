-- uses: departure_weather
WITH pairs AS (
    SELECT station, dep_delay_min AS delay,
        unnest(['air_temperature', 'humidity', 'wind_speed', 'horiz_vision']) AS measure,
        unnest([air_temperature, humidity, wind_speed, horiz_vision]) AS value
    FROM departure_weather
    WHERE NOT cancelled_flag AND dep_delay_min IS NOT NULL
)
SELECT station, measure, count(*) AS pairs,
    CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT delay) > 1
        THEN corr(delay, value)
    END AS correlation,
    CASE WHEN count(DISTINCT value) > 1 THEN regr_slope(delay, value) END AS slope
FROM pairs
WHERE value IS NOT NULL
GROUP BY ALL
