-- uses: departure_weather, stage_weather
WITH cancellations AS (
    SELECT origin_airport_dk, date_trunc('hour', scheduled_dep) AS hour_start, station,
        count(*) AS cancelled
    FROM departure_weather
    WHERE cancelled_flag
    GROUP BY ALL
), bad_weather AS (
    SELECT station, date_trunc('hour', local_time) AS hour_start, count(*) AS bad_readings,
        min(horiz_vision) AS min_visibility, max(wind_speed) AS max_wind_speed
    FROM stage_weather
    WHERE horiz_vision < 2 OR wind_speed >= 12
    GROUP BY ALL
)
SELECT * FROM cancellations JOIN bad_weather USING (station, hour_start)
