-- uses: stage_flights, stage_airports
WITH clocked AS (
    SELECT flights.*, unnest([false, true]) AS legacy_minutes,
        if(
            cancelled_flag,
            [scheduled_dep_tm],
            [scheduled_dep_tm, actual_dep_tm, wheels_off_tm, wheels_on_tm]
        ) AS clocks
    FROM (SELECT *, row_number() OVER () AS staged_row FROM stage_flights) AS flights
    LEFT JOIN stage_airports ON iata_code = origin_airport_dk
    WHERE origin_airport_dk IN ('JAC', 'LAR', 'GCC', 'RIW')
), timed AS (
    SELECT *,
        [
            flight_date + to_hours(c // 100)
                + to_minutes(if(legacy_minutes AND c % 100 < 10, 0, c % 100))
            FOR c IN clocks
        ] AS times,
        CASE
            WHEN cancelled_flag AND length(rtrim(cancellation_code, ' ')) > 1 THEN 'too_long'
            WHEN list_bool_or([c < 0 OR c > 2400 OR c % 100 > 59 FOR c IN clocks]) THEN 'bad_clock'
        END AS fault
    FROM clocked
)
SELECT *,
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN carrier_flight_num IS NOT NULL AND times[1] IS NOT NULL AND count(*) OVER (
            PARTITION BY legacy_minutes, cancelled_flag, fault, carrier_flight_num, times[1],
                origin_airport_dk
        ) > 1 THEN 'shared_key'
    END AS reason
FROM timed
