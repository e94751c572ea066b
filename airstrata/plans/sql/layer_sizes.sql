SELECT unnest(['ods', 'stg', 'dds', 'dds_dict', 'dm']) AS layer,
    unnest([1, 0, 0, 0, 0])::BIGINT AS table_count,
    unnest([count(*), 0, 0, 0, 0]) AS row_count
FROM ods_airports
