-- Hours between booking and departure per class over fact rows.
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
b AS (
  SELECT booking_id, CASE WHEN regexp_full_match(trim(booking_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(trim(booking_timestamp), 1, 4) <> '0000' THEN try_cast(trim(booking_timestamp) AS TIMESTAMP) END AS booking_timestamp,
         flight_id, customer_id, quantity
  FROM raw_booking
),
fact AS (
  SELECT f.flight_id, f.departure_airport, f.destination_airport, f.departing_timestamp, f.duration_hours,
         f.price_baht, f.flight_class, b.booking_id, b.booking_timestamp, b.customer_id, b.quantity
  FROM f JOIN b ON f.flight_id = b.flight_id
  WHERE b.booking_timestamp < f.departing_timestamp
),
lead AS (SELECT flight_class, CAST(date_diff('microsecond', booking_timestamp, departing_timestamp) AS DOUBLE) / CAST(3600000000 AS DOUBLE) AS h FROM fact)
SELECT flight_class, count(*) AS bookings, min(h) AS min_lead_hours, avg(h) AS avg_lead_hours, max(h) AS max_lead_hours
FROM lead GROUP BY flight_class
