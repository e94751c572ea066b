-- uses: loaded_weather_records
SELECT * EXCLUDE (file_name) FROM loaded_weather_records
