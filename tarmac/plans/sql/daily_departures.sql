-- Clean flights per departure day, every day between the first and last shown.
WITH f AS (
  SELECT flight_id, departure_airport, destination_airport,
         CASE WHEN regexp_full_match(trim(departing_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(trim(departing_timestamp), 1, 4) <> '0000' THEN try_cast(trim(departing_timestamp) AS TIMESTAMP) END AS departing_timestamp,
         duration_hours, price_baht, flight_class
  FROM raw_flight
  WHERE departure_airport IS NOT NULL AND destination_airport IS NOT NULL
    AND departure_airport <> destination_airport
    AND ((flight_class = 'Economy' AND price_baht BETWEEN 1000 AND 30000)
      OR (flight_class = 'Business' AND price_baht BETWEEN 10000 AND 100000)
      OR (flight_class = 'First' AND price_baht BETWEEN 30000 AND 200000))
),
d AS (SELECT CAST(departing_timestamp AS DATE) AS day FROM f WHERE departing_timestamp IS NOT NULL),
days AS (
  SELECT CAST(g AS DATE) AS day
  FROM (SELECT min(day) AS lo, max(day) AS hi FROM d) r, generate_series(r.lo, r.hi, INTERVAL 1 DAY) t(g)
  WHERE r.lo IS NOT NULL
)
SELECT days.day, count(d.day) AS flights
FROM days LEFT JOIN d ON d.day = days.day GROUP BY days.day
