-- uses: stage_flights, stage_airports
WITH codes AS (
    SELECT origin_airport_dk AS airport_code FROM stage_flights
    UNION SELECT dest_airport_dk FROM stage_flights
), counted AS (
    SELECT airport_code,
        (SELECT count(*) FROM stage_flights WHERE origin_airport_dk = airport_code) AS departures,
        (SELECT count(*) FROM stage_flights WHERE dest_airport_dk = airport_code) AS arrivals,
        (SELECT count(*) FROM stage_airports WHERE iata_code = airport_code) AS dictionary_rows
    FROM codes
    WHERE airport_code IS NOT NULL
)
SELECT *,
    CASE
        WHEN dictionary_rows = 0 THEN 'missing'
        WHEN dictionary_rows > 1 THEN 'ambiguous'
        WHEN airport_code IN (
            SELECT iata_code FROM stage_airports SEMI JOIN ods_weather ON station = icao_code
        ) THEN 'ok'
        ELSE 'no_weather'
    END AS status
FROM counted
