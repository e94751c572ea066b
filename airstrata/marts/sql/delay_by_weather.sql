-- uses: departure_weather
SELECT origin_airport_dk,
    CASE
        WHEN horiz_vision < 2 THEN 'low'
        WHEN horiz_vision <= 7 THEN 'reduced'
        WHEN horiz_vision >= 8 THEN 'good'
        ELSE 'unknown'
    END AS visibility_band,
    CASE
        WHEN wind_speed >= 10 THEN 'strong' WHEN wind_speed < 10 THEN 'light' ELSE 'unknown'
    END AS wind_band,
    count(*) AS flights, count(*) FILTER (cancelled_flag) AS cancelled,
    count(*) FILTER (NOT cancelled_flag AND dep_delay_min >= 15) AS delayed,
    avg(dep_delay_min) FILTER (NOT cancelled_flag) AS mean_dep_delay
FROM departure_weather
WHERE origin_airport_dk IS NOT NULL
GROUP BY ALL
