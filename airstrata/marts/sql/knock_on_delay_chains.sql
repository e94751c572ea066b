-- uses: aircraft_rotations
WITH marked AS (
    SELECT *, (lag(dep_delay_min) OVER rotation >= 15 AND ground_min <= 120) IS NOT TRUE AS opens
    FROM aircraft_rotations
    WINDOW rotation AS (PARTITION BY tail_num ORDER BY leg_no)
), chained AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY tail_num ORDER BY leg_no) AS chain
    FROM marked
    WHERE dep_delay_min >= 15
)
SELECT tail_num, min(scheduled_dep) AS first_scheduled_dep,
    arg_min(origin_airport_dk, leg_no) AS first_origin,
    arg_min(dep_delay_min, leg_no) AS first_delay_min,
    arg_max(dest_airport_dk, leg_no) AS last_dest, count(*) AS legs,
    (sum(dep_delay_min) FILTER (NOT opens))::BIGINT AS knock_on_min
FROM chained
GROUP BY tail_num, chain
HAVING count(*) > 1
