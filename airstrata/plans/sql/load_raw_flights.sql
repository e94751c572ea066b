-- uses: loaded_flight_records
SELECT * EXCLUDE (file_name) FROM loaded_flight_records
