-- The rows that a statement over the line archives gains and loses through June's flight files.
WITH files_until_may AS MATERIALIZED (
    SELECT * FROM flight_lines WHERE NOT ends_with(file_name, '-2024-06.csv')
), before_june AS MATERIALIZED (
    WITH flight_lines AS (FROM files_until_may) SELECT * FROM ($statement)
), with_june AS MATERIALIZED ($statement)
SELECT 'added' AS change_type, * FROM (FROM with_june EXCEPT ALL FROM before_june)
UNION ALL
SELECT 'withdrawn', * FROM (FROM before_june EXCEPT ALL FROM with_june)
