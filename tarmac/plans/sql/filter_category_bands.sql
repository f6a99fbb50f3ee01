-- Raw flights priced inside their class's band.
SELECT * FROM raw_flight
WHERE (flight_class = 'Economy' AND price_baht BETWEEN 1000 AND 30000)
   OR (flight_class = 'Business' AND price_baht BETWEEN 10000 AND 100000)
   OR (flight_class = 'First' AND price_baht BETWEEN 30000 AND 200000)
