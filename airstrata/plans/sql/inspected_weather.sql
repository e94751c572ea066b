SELECT *,
    CASE WHEN regexp_full_match(
        local_time, '\d{1,2}\.\d{1,2}\.\d{4} ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?'
    ) THEN try_strptime(local_time, ['%d.%m.%Y %H:%M', '%d.%m.%Y %H:%M:%S']) END AS parsed_time
FROM ods_weather
