-- uses: stage_flights
WITH RECURSIVE routes AS (
    SELECT origin_airport_dk AS origin, dest_airport_dk AS dest,
        min(distance_miles)::BIGINT AS miles
    FROM stage_flights
    WHERE NOT cancelled_flag AND distance_miles > 0 AND origin_airport_dk <> dest_airport_dk
    GROUP BY ALL
), best(start_airport, airport, fewest_legs, fewest_miles) USING KEY (start_airport, airport) AS (
    SELECT origin, dest, 1, miles FROM routes WHERE origin IN ('JAC', 'LAR', 'GCC', 'RIW')
    UNION ALL
    SELECT best.start_airport, dest, least(min(best.fewest_legs + 1), known.fewest_legs),
        min(best.fewest_miles + miles)
    FROM best
    JOIN routes ON origin = best.airport
    LEFT JOIN recurring.best AS known
        ON known.start_airport = best.start_airport AND known.airport = dest
    WHERE known.airport IS NULL OR best.fewest_miles + miles < known.fewest_miles
    GROUP BY best.start_airport, dest, known.fewest_legs
)
SELECT * FROM best WHERE airport <> start_airport
