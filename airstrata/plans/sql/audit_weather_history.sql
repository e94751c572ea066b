-- uses: weather_versions
WITH linked AS (
    SELECT *, count(*) OVER (PARTITION BY airport_rk, effective_from_dttm) AS sharing_start,
        EXISTS (
            SELECT 1 FROM weather_versions AS other
            WHERE other.airport_rk = version.airport_rk
                AND other.effective_from_dttm = version.effective_to_dttm + INTERVAL 1 MILLISECOND
        ) AS has_successor
    FROM weather_versions AS version
)
SELECT airport_rk, count(*) AS versions, count(*) FILTER (is_current_flg) AS current_versions,
    count(*) FILTER (effective_to_dttm < effective_from_dttm) AS inverted_versions,
    count(DISTINCT effective_from_dttm) FILTER (sharing_start > 1) AS conflicting_times,
    count(*) FILTER (NOT is_current_flg AND NOT has_successor) AS broken_links,
    min(effective_from_dttm) AS first_from, max(effective_from_dttm) AS last_from
FROM linked
GROUP BY ALL
