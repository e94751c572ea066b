-- uses: inspected_flights, stage_flights, completed_flights, cancelled_flights
WITH origins AS (
    SELECT origin_code, count(*) AS raw_rows, count(*) FILTER (fate = 'dropped') AS dropped_rows,
        count(*) FILTER (fate NOT IN ('dropped', 'accepted')) AS rejected_rows
    FROM inspected_flights
    GROUP BY ALL
), counted AS (
    SELECT *,
        (SELECT count(*) FROM stage_flights
            WHERE origin_airport_dk IS NOT DISTINCT FROM origin_code) AS staged_rows,
        (SELECT count(*) FROM completed_flights
            WHERE origin_airport_dk = origin_code) AS completed_rows,
        (SELECT count(*) FROM cancelled_flights
            WHERE origin_airport_dk = origin_code) AS cancelled_rows
    FROM origins
)
SELECT origin_code, raw_rows, dropped_rows, rejected_rows,
    raw_rows - dropped_rows - rejected_rows - staged_rows AS duplicate_rows,
    staged_rows, completed_rows, cancelled_rows,
    staged_rows - completed_rows - cancelled_rows AS unpublished_rows
FROM counted
