-- Each clean flight with the first flight that leaves its destination later and does not lead back.
WITH flight AS MATERIALIZED (
  SELECT row_number() OVER () AS line, *, departing_timestamp + to_hours(duration_hours) AS arrival_timestamp FROM {flight}
), choice AS (
  SELECT f.line, o.flight_id, o.departing_timestamp, o.destination_airport,
         row_number() OVER (PARTITION BY f.line ORDER BY o.departing_timestamp, o.flight_id, o.destination_airport) AS nth
  FROM flight AS f JOIN flight AS o ON o.departure_airport = f.destination_airport
  WHERE o.departing_timestamp >= f.arrival_timestamp AND o.destination_airport <> f.departure_airport
)
SELECT f.flight_id, f.departure_airport, f.destination_airport, f.arrival_timestamp,
       c.flight_id AS onward_flight_id, c.departing_timestamp AS onward_timestamp, c.destination_airport AS onward_airport,
       (epoch_us(c.departing_timestamp) - epoch_us(f.arrival_timestamp)) / 3600000000.0 AS wait_hours
FROM flight AS f LEFT JOIN choice AS c ON c.line = f.line AND c.nth = 1
