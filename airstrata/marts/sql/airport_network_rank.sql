-- uses: stage_flights
WITH RECURSIVE routes AS (
    SELECT origin_airport_dk AS origin, dest_airport_dk AS dest, count(*) AS flights
    FROM stage_flights
    WHERE NOT cancelled_flag AND origin_airport_dk <> dest_airport_dk
    GROUP BY ALL
), airports AS (
    SELECT origin AS airport, sum(flights)::BIGINT AS departures, count(*) OVER () AS n
    FROM (SELECT origin, flights FROM routes UNION ALL SELECT dest, 0 FROM routes)
    GROUP BY origin
), scores(iteration, airport, departures, score) AS (
    SELECT 0, airport, departures, 1 / n FROM airports
    UNION ALL
    SELECT iteration + 1, airport, airports.departures, 0.15::DOUBLE / n + 0.85 * (
        (SELECT coalesce(sum(score), 0) FROM scores WHERE departures = 0) / n
        + (
            SELECT coalesce(sum(sender.score * flights / sender.departures), 0)
            FROM scores AS sender JOIN routes ON origin = sender.airport
            WHERE dest = airports.airport
        )
    )
    FROM scores JOIN airports USING (airport)
    WHERE iteration < 20
)
SELECT airport, departures, score FROM scores WHERE iteration = 20
