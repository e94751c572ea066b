-- uses: aircraft_rotations
WITH RECURSIVE legs AS (
    SELECT *, scheduled_dep::DATE AS leg_date FROM aircraft_rotations WHERE arrived > departed
), journeys(start_airport, travel_date, airport, ended) AS (
    SELECT origin_airport_dk, leg_date, dest_airport_dk, arrived
    FROM legs
    WHERE origin_airport_dk IN ('JAC', 'LAR', 'GCC', 'RIW')
    UNION
    SELECT start_airport, travel_date, dest_airport_dk, arrived
    FROM journeys
    JOIN legs ON leg_date = travel_date AND origin_airport_dk = airport
        AND departed >= ended + INTERVAL 30 MINUTE
)
SELECT start_airport, travel_date, airport, min(ended) AS earliest_arrival
FROM journeys
WHERE airport <> start_airport
GROUP BY ALL
