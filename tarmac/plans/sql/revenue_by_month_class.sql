-- Bookings, seats and revenue per departure month and class over mart rows.
SELECT CAST(date_trunc('month', departing_timestamp) AS DATE) AS month, flight_class, count(*) AS bookings, CAST(sum(quantity) AS BIGINT) AS seats,
       CAST(sum(price_baht * quantity) AS BIGINT) AS revenue_baht
FROM {mart} GROUP BY 1, 2
