-- uses: converted_flights
WITH reports AS (
    SELECT *,
        CASE WHEN regexp_full_match(scheduled_arr_tm, ' *[+-]?\d+ *')
            THEN try_cast(scheduled_arr_tm AS INT)
        END AS arrival_clock,
        scheduled_dep_tm // 100 * 60 + scheduled_dep_tm % 100 AS leaves,
        arrival_clock // 100 * 60 + arrival_clock % 100 AS lands
    FROM converted_flights
), legs AS (
    SELECT tail_num, flight_date + to_minutes(leaves) AS scheduled_dep, origin_airport_dk,
        dest_airport_dk, dep_delay_min, scheduled_dep + to_minutes(dep_delay_min) AS departed,
        scheduled_dep + to_minutes((lands - leaves + 1440) % 1440) + to_minutes(arr_delay_min)
            AS arrived
    FROM reports
    WHERE NOT cancelled_flag AND tail_num <> '' AND origin_airport_dk IS NOT NULL
        AND dest_airport_dk IS NOT NULL AND dep_delay_min IS NOT NULL AND arr_delay_min IS NOT NULL
        AND scheduled_dep_tm BETWEEN 0 AND 2400 AND scheduled_dep_tm % 100 < 60
        AND arrival_clock BETWEEN 0 AND 2400 AND arrival_clock % 100 < 60
    QUALIFY row_number() OVER (
        PARTITION BY tail_num, scheduled_dep
        ORDER BY processed_dttm DESC, origin_airport_dk, dest_airport_dk, departed, arrived
    ) = 1
)
SELECT tail_num, scheduled_dep, row_number() OVER rotation AS leg_no, origin_airport_dk,
    dest_airport_dk, dep_delay_min, departed, arrived,
    CASE WHEN lag(dest_airport_dk) OVER rotation = origin_airport_dk
        THEN date_diff('minute', lag(arrived) OVER rotation, departed)
    END AS ground_min
FROM legs
WINDOW rotation AS (PARTITION BY tail_num ORDER BY scheduled_dep)
