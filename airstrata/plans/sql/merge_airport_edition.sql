-- uses: stage_airports, load_raw_airports
WITH editions AS (
    SELECT *
    FROM (
        SELECT 1 AS edition, * FROM stage_airports
        UNION ALL SELECT 2, id, ident, type, name, icao_code, iata_code FROM load_raw_airports
    )
    WHERE ident IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY edition, ident ORDER BY id, type, name, icao_code, iata_code
    ) = 1
), versions AS (
    SELECT * EXCLUDE (edition), min(edition) AS since, false AS is_deleted_flg
    FROM editions
    GROUP BY ALL
    UNION ALL
    SELECT * EXCLUDE (edition), 2, true
    FROM editions
    WHERE ident NOT IN (SELECT ident FROM editions WHERE edition = 2)
)
SELECT ident, row_number() OVER (PARTITION BY ident ORDER BY since)::INT AS version_no,
    id, type, name, icao_code, iata_code,
    since = max(since) OVER (PARTITION BY ident) AS is_current_flg, is_deleted_flg
FROM versions
