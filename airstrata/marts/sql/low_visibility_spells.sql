-- uses: departure_weather, versions_in_force
WITH numbered AS (
    SELECT *, count(*) FILTER (horiz_vision IS NULL OR horiz_vision >= 2)
        OVER (PARTITION BY airport_rk ORDER BY effective_from_dttm) AS breaks_so_far
    FROM versions_in_force
), spells AS (
    SELECT airport_rk, min(effective_from_dttm) AS spell_start,
        nullif(max(next_start), TIMESTAMP '5999-01-01') AS spell_end, count(*) AS versions
    FROM numbered
    WHERE horiz_vision < 2
    GROUP BY airport_rk, breaks_so_far
)
SELECT airport_rk AS station, spell_start, spell_end, versions, count(scheduled_dep) AS flights,
    count(*) FILTER (cancelled_flag) AS cancelled,
    sum(if(NOT cancelled_flag AND dep_delay_min > 0, dep_delay_min, 0))::BIGINT AS delay_minutes
FROM spells
LEFT JOIN departure_weather ON station = airport_rk AND scheduled_dep >= spell_start
    AND scheduled_dep < coalesce(spell_end, TIMESTAMP 'infinity')
GROUP BY ALL
