-- uses: table_sizes
SELECT table_name,
    table_name NOT LIKE 'dds%' AND table_name <> 'stg.flights' AS visible_after_stop,
    if(visible_after_stop, 1, 2) AS built_in_run, row_count
FROM table_sizes
