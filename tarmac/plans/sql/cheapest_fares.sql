-- The lowest fare per airport pair, class and month of departure, direct or with one change.
WITH flight AS MATERIALIZED (
  SELECT *, departing_timestamp + to_hours(duration_hours) AS lands FROM {flight} WHERE departing_timestamp IS NOT NULL
), journey AS (
  SELECT departure_airport, destination_airport, flight_class, departing_timestamp, price_baht, 0 AS stops, NULL AS via_airport FROM flight
  UNION ALL
  SELECT f.departure_airport, s.destination_airport, f.flight_class, f.departing_timestamp, f.price_baht + s.price_baht, 1, f.destination_airport
  FROM flight AS f JOIN flight AS s ON s.departure_airport = f.destination_airport AND s.flight_class = f.flight_class
  WHERE s.departing_timestamp BETWEEN f.lands AND f.lands + INTERVAL 24 HOUR AND s.destination_airport <> f.departure_airport
)
SELECT departure_airport, destination_airport, flight_class, CAST(date_trunc('month', departing_timestamp) AS DATE) AS month,
       price_baht, stops, via_airport
FROM journey
QUALIFY row_number() OVER (PARTITION BY departure_airport, destination_airport, flight_class, month ORDER BY price_baht, stops, via_airport) = 1
