WITH parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(split_part(flight_dt, ' ', 1), '\d{1,2}/\d{1,2}/\d{4}')
            THEN try_strptime(split_part(flight_dt, ' ', 1), '%m/%d/%Y')::DATE
        END AS flight_date,
        [scheduled_dep_tm, actual_dep_tm, wheels_off_tm, wheels_on_tm] AS clocks,
        [
            distance, dep_delay_min, arr_delay_min, carrier_delay_min, weather_delay_min,
            nas_delay_min, security_delay_min, late_aircraft_delay_min
        ] AS numbers
    FROM ods_flights
)
SELECT * EXCLUDE (clocks, numbers),
    CASE
        WHEN flight_dt IS NULL OR flight_date NOT BETWEEN '2024-01-01' AND '2024-06-30'
            THEN 'dropped'
        WHEN flight_date IS NULL THEN 'bad_date'
        WHEN list_bool_or([
            trim(c, ' ') <> ''
                AND (NOT regexp_full_match(c, ' *[+-]?\d+ *') OR try_cast(c AS INT) IS NULL)
            FOR c IN clocks
        ]) THEN 'bad_clock'
        WHEN list_bool_or([isnan(n) OR n < -2147483648.5 OR n >= 2147483647.5 FOR n IN numbers])
            THEN 'bad_number'
        WHEN length(rtrim(carrier_code, ' ')) > 5 OR list_bool_or([
            length(rtrim(code, ' ')) > 10 FOR code IN [carrier_flight_num, origin_code, dest_code]
        ]) THEN 'too_long'
        ELSE 'accepted'
    END AS fate
FROM parsed
