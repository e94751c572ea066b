WITH lines AS (
    SELECT 'flight_lines' AS table_name, ',' AS sep, 30 AS width, * FROM flight_lines
    UNION ALL SELECT 'airport_lines', ',', 19, * FROM airport_lines
    UNION ALL SELECT 'weather_lines', ';', 14, * FROM weather_lines
), split AS (
    SELECT *, regexp_extract_all(
        line_text || sep, '("(?:[^"]|"")*"|[^"' || sep || ']*)' || sep, 1
    ) AS pieces
    FROM lines
    QUALIFY line_no > min(line_no) OVER (PARTITION BY table_name, file_name)
)
SELECT table_name, file_name, line_no,
    len(pieces) = width
        AND array_to_string([piece || sep FOR piece IN pieces], '') = line_text || sep
        AS well_formed,
    [
        nullif(if(starts_with(piece, '"'), replace(piece[2:-2], '""', '"'), piece), '')
        FOR piece IN pieces
    ] AS f
FROM split
