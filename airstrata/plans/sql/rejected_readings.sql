-- uses: inspected_readings
SELECT reason, * EXCLUDE (reason, first_seen) FROM inspected_readings WHERE reason IS NOT NULL
