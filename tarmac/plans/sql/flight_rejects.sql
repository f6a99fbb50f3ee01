-- Every invalid flight row with the first rule it breaks.
SELECT flight_id, departure_airport, destination_airport, flight_class, price_baht,
       CASE WHEN departure_airport IS NULL OR destination_airport IS NULL THEN 'missing_airport'
            WHEN departure_airport = destination_airport THEN 'same_airport'
            WHEN flight_class IS NULL OR flight_class NOT IN ('Economy', 'Business', 'First') THEN 'unknown_class'
            WHEN price_baht IS NULL THEN 'missing_price'
            ELSE 'price_out_of_band' END AS reason
FROM raw_flight
WHERE NOT coalesce(departure_airport IS NOT NULL AND destination_airport IS NOT NULL
      AND departure_airport <> destination_airport
      AND ((flight_class = 'Economy' AND price_baht BETWEEN 1000 AND 30000)
        OR (flight_class = 'Business' AND price_baht BETWEEN 10000 AND 100000)
        OR (flight_class = 'First' AND price_baht BETWEEN 30000 AND 200000)), false)
