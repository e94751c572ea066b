-- uses: stage_weather
WITH spacings AS (
    SELECT station, local_time AS gap_start,
        lead(local_time) OVER (PARTITION BY station ORDER BY local_time) AS gap_end,
        date_diff('second', gap_start, gap_end) AS gap_seconds
    FROM (SELECT DISTINCT station, local_time FROM stage_weather WHERE local_time IS NOT NULL)
), usual AS (
    SELECT station, list(gap_seconds ORDER BY gap_seconds)[(count(*) + 1) // 2] AS usual_seconds
    FROM spacings
    WHERE gap_end IS NOT NULL
    GROUP BY station
)
SELECT * FROM spacings JOIN usual USING (station) WHERE gap_seconds > 3 * usual_seconds
