-- uses: completed_candidates
SELECT * EXCLUDE (legacy_minutes, reason)
FROM completed_candidates
WHERE legacy_minutes AND reason IS NULL
