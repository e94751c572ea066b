-- uses: source_records, check_field_types
SELECT file_name, f[1]::INT AS year, f[2]::INT AS month, f[3] AS flight_dt, f[4] AS carrier_code,
    f[5] AS tail_num, f[6] AS carrier_flight_num, f[7] AS origin_code, f[8] AS origin_city_name,
    f[9] AS dest_code, f[10] AS dest_city_name, f[11] AS scheduled_dep_tm, f[12] AS actual_dep_tm,
    f[13]::DOUBLE AS dep_delay_min, f[14]::DOUBLE AS dep_delay_group_num, f[15] AS wheels_off_tm,
    f[16] AS wheels_on_tm, f[17] AS scheduled_arr_tm, f[18] AS actual_arr_tm,
    f[19]::DOUBLE AS arr_delay_min, f[20]::DOUBLE AS arr_delay_group_num,
    f[21]::DOUBLE AS cancelled_flg, f[22] AS cancellation_code, f[23]::DOUBLE AS flights_cnt,
    f[24]::DOUBLE AS distance, f[25]::DOUBLE AS distance_group_num,
    f[26]::DOUBLE AS carrier_delay_min, f[27]::DOUBLE AS weather_delay_min,
    f[28]::DOUBLE AS nas_delay_min, f[29]::DOUBLE AS security_delay_min,
    f[30]::DOUBLE AS late_aircraft_delay_min
FROM source_records ANTI JOIN check_field_types USING (table_name, file_name)
WHERE table_name = 'flight_lines' AND regexp_matches(file_name, '-2024-0[1-6]\.csv$')
