-- Flights, distinct destinations and share of all clean flights per departure airport.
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
)
SELECT departure_airport, count(*) AS flights, count(DISTINCT destination_airport) AS destinations,
       count(*) / (SELECT count(*) FROM f) AS share
FROM f GROUP BY departure_airport
