WITH RECURSIVE codes AS (
    SELECT DISTINCT ident, unnest([ident, icao_code, gps_code, iata_code]) AS code,
        unnest([false, false, false, true]) AS is_booking
    FROM ods_airports
    WHERE ident <> ''
), connected(ident, other) AS (
    SELECT ident, ident FROM codes
    UNION
    SELECT connected.ident, theirs.ident
    FROM connected
    JOIN codes AS ours ON ours.ident = other AND ours.code <> ''
    JOIN codes AS theirs USING (code, is_booking)
)
SELECT ident, min(other) AS group_ident, count(*) AS group_size FROM connected GROUP BY ident
