-- uses: stage_weather
SELECT * FROM stage_weather WHERE local_time IS NULL
