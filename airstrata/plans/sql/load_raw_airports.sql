-- uses: source_records, check_field_types
SELECT f[1]::BIGINT AS id, f[2] AS ident, f[3] AS type, f[4] AS name,
    f[5]::DECIMAL(10, 6) AS latitude_deg, f[6]::DECIMAL(10, 6) AS longitude_deg,
    f[7]::INT AS elevation_ft, f[8] AS continent, f[9] AS iso_country, f[10] AS iso_region,
    f[11] AS municipality, f[12] AS scheduled_service, f[13] AS icao_code, f[14] AS iata_code,
    f[15] AS gps_code, f[16] AS local_code, f[17] AS home_link, f[18] AS wikipedia_link,
    f[19] AS keywords
FROM source_records ANTI JOIN check_field_types USING (table_name, file_name)
WHERE table_name = 'airport_lines'
