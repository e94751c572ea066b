-- uses: timed_flights
SELECT cancelled_flag, carrier_flight_num, scheduled_dep, origin_airport_dk,
    count(*) AS row_count, count(DISTINCT carrier_code) AS carrier_count
FROM timed_flights
WHERE carrier_flight_num IS NOT NULL AND scheduled_dep IS NOT NULL AND origin_airport_dk IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
