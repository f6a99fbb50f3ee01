-- Every booking row that yields no fact row, with the reason.
WITH rf AS (
  SELECT flight_id, (departure_airport IS NOT NULL AND destination_airport IS NOT NULL
    AND departure_airport <> destination_airport
    AND ((flight_class = 'Economy' AND price_baht BETWEEN 1000 AND 30000)
      OR (flight_class = 'Business' AND price_baht BETWEEN 10000 AND 100000)
      OR (flight_class = 'First' AND price_baht BETWEEN 30000 AND 200000))) AS valid, CASE WHEN regexp_full_match(trim(departing_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(trim(departing_timestamp), 1, 4) <> '0000' THEN try_cast(trim(departing_timestamp) AS TIMESTAMP) END AS dep FROM raw_flight
),
s AS (
  SELECT flight_id, bool_or(coalesce(valid, false)) AS any_valid,
         max(CASE WHEN valid THEN dep END) AS last_dep
  FROM rf WHERE flight_id IS NOT NULL GROUP BY flight_id
),
r AS (SELECT *, CASE WHEN regexp_full_match(trim(booking_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(trim(booking_timestamp), 1, 4) <> '0000' THEN try_cast(trim(booking_timestamp) AS TIMESTAMP) END AS booked FROM raw_booking)
SELECT r.booking_id, r.booking_timestamp, r.flight_id, r.customer_id, r.quantity,
       CASE WHEN r.flight_id IS NULL THEN 'missing_flight_id'
            WHEN s.flight_id IS NULL THEN 'unknown_flight'
            WHEN NOT s.any_valid THEN 'invalid_flight'
            WHEN r.booked IS NULL THEN 'missing_booking_time'
            WHEN s.last_dep IS NULL THEN 'missing_departure_time'
            ELSE 'not_before_departure' END AS reason
FROM r LEFT JOIN s ON s.flight_id = r.flight_id
WHERE NOT coalesce(r.booked < s.last_dep, false)
