-- uses: stage_flights, stage_airports
SELECT carrier_code, carrier_flight_num, flight_date, scheduled_dep_tm, origin_airport_dk,
    dest_airport_dk, id AS airport_id, type AS airport_type, name AS airport_name, icao_code
FROM stage_flights LEFT JOIN stage_airports ON iata_code = origin_airport_dk
