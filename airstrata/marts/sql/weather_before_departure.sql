-- uses: departure_weather, versions_in_force
WITH departures AS (
    SELECT station, scheduled_dep, count(*) AS flights
    FROM departure_weather
    WHERE station IS NOT NULL AND scheduled_dep IS NOT NULL
    GROUP BY ALL
)
SELECT station, scheduled_dep, flights, count(airport_rk) AS readings,
    min(horiz_vision) AS min_visibility, max(wind_speed) AS max_wind_speed,
    avg(air_temperature) AS mean_temperature
FROM departures
LEFT JOIN versions_in_force ON airport_rk = station
    AND effective_from_dttm > scheduled_dep - INTERVAL 3 HOUR
    AND effective_from_dttm <= scheduled_dep
GROUP BY ALL
