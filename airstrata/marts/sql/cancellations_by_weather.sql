-- uses: departure_weather
WITH listed AS (
    SELECT *, list_distinct([
        translate(trim(piece, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FOR piece IN string_split(description_rain, ';') IF trim(piece, ' ') <> ''
    ]) AS pieces
    FROM departure_weather
    WHERE effective_from_dttm IS NOT NULL
)
SELECT station, phenomenon, count(*) AS flights, count(*) FILTER (cancelled_flag) AS cancelled,
    count(*) FILTER (cancelled_flag AND rtrim(cancellation_code, ' ') = 'B') AS weather_cancelled,
    cancelled / flights AS cancellation_rate
FROM (SELECT *, unnest(if(len(pieces) > 0, pieces, ['no rain'])) AS phenomenon FROM listed)
GROUP BY station, phenomenon
