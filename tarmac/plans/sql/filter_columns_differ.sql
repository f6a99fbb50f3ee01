-- Raw flights between two known, different airports.
SELECT * FROM raw_flight WHERE departure_airport IS NOT NULL AND destination_airport IS NOT NULL AND departure_airport <> destination_airport
