WITH located AS (
    SELECT *, radians(latitude_deg) AS phi, radians(longitude_deg) AS theta
    FROM ods_airports
    WHERE latitude_deg BETWEEN -90 AND 90 AND longitude_deg BETWEEN -180 AND 180
), sites AS (
    SELECT * FROM located WHERE icao_code IN (SELECT station FROM ods_weather)
), measured AS (
    SELECT field.ident, field.latitude_deg, field.longitude_deg, site.icao_code,
        2 * 6371 * asin(least(1, sqrt(
            sin((field.phi - site.phi) / 2) ^ 2
            + cos(field.phi) * cos(site.phi) * sin((field.theta - site.theta) / 2) ^ 2
        ))) AS km
    FROM located AS field
    LEFT JOIN sites AS site
        ON site.latitude_deg BETWEEN field.latitude_deg - 1 AND field.latitude_deg + 1
    WHERE field.ident IS NOT NULL
)
SELECT ident, latitude_deg, longitude_deg,
    first(icao_code ORDER BY round(km, 9), icao_code) FILTER (km <= 100) AS station,
    min(km) FILTER (km <= 100) AS distance_km
FROM measured
GROUP BY ALL
