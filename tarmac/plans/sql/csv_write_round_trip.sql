-- Raw flights after a text round trip: empty text comes back as null.
SELECT flight_id, nullif(departure_airport, '') AS departure_airport, nullif(destination_airport, '') AS destination_airport,
       nullif(departing_timestamp, '') AS departing_timestamp, duration_hours, price_baht,
       nullif(flight_class, '') AS flight_class
FROM raw_flight
