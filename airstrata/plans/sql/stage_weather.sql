-- uses: first_seen_readings
SELECT * EXCLUDE (first_seen) FROM first_seen_readings
