-- Bookings, seats and revenue per airport pair over mart rows.
SELECT departure_airport, destination_airport, count(*) AS bookings, CAST(sum(quantity) AS BIGINT) AS seats,
       CAST(sum(price_baht * quantity) AS BIGINT) AS revenue_baht
FROM {mart} GROUP BY departure_airport, destination_airport
