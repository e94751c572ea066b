SELECT DISTINCT id, ident, type, name, icao_code, iata_code FROM ods_airports
