-- uses: completed_flights
SELECT detail_level,
    if(detail_level >= 1, origin_airport_dk, NULL) AS origin_airport_dk,
    if(detail_level >= 2, date_trunc('month', flight_date)::DATE, NULL) AS flight_month,
    if(detail_level >= 3, carrier_code, NULL) AS carrier_code,
    count(*) AS flights,
    sum(COLUMNS('^(carrier|weather|nas|security)_delay_min$|^late_aircraft_min$'))::BIGINT
FROM (SELECT *, unnest([0, 1, 2, 3]) AS detail_level FROM completed_flights)
GROUP BY 1, 2, 3, 4
