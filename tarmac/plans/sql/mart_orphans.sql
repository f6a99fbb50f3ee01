-- Fact rows that reach no mart row, with the first failed lookup.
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
a AS (
  SELECT airport_code, airport_name, city_name, country_code
  FROM raw_airport WHERE country_code IS NOT NULL
),
c AS (
  SELECT country,
         CASE WHEN regexp_matches(iso_codes, '^[A-Za-z0-9_]{2}') THEN substr(iso_codes, 1, 2) END AS iso_code_2_digits
  FROM raw_country
),
ap AS (
  SELECT a.airport_code, bool_or(c.iso_code_2_digits IS NOT NULL) AS has_country
  FROM a LEFT JOIN c ON c.iso_code_2_digits = a.country_code GROUP BY a.airport_code
),
cu AS (
  SELECT r.customer_id, bool_or(c.iso_code_2_digits IS NOT NULL) AS has_country
  FROM raw_customer r LEFT JOIN c ON c.iso_code_2_digits = r.country_code
  WHERE r.customer_id IS NOT NULL GROUP BY r.customer_id
),
x AS (
  SELECT fact.booking_id, fact.flight_id, fact.customer_id, fact.departure_airport, fact.destination_airport,
         CASE WHEN dep.airport_code IS NULL THEN 'departure_airport_unknown'
              WHEN des.airport_code IS NULL THEN 'destination_airport_unknown'
              WHEN NOT dep.has_country THEN 'departure_country_unknown'
              WHEN NOT des.has_country THEN 'destination_country_unknown'
              WHEN cu.customer_id IS NULL THEN 'customer_unknown'
              WHEN NOT cu.has_country THEN 'customer_country_unknown' END AS reason
  FROM fact
  LEFT JOIN ap dep ON dep.airport_code = fact.departure_airport
  LEFT JOIN ap des ON des.airport_code = fact.destination_airport
  LEFT JOIN cu ON cu.customer_id = fact.customer_id
)
SELECT * FROM x WHERE reason IS NOT NULL
