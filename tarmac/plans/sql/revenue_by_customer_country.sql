-- Bookings, seats and revenue per customer country over mart rows.
SELECT cus_country_code, country, count(*) AS bookings, CAST(sum(quantity) AS BIGINT) AS seats,
       CAST(sum(price_baht * quantity) AS BIGINT) AS revenue_baht
FROM {mart} GROUP BY cus_country_code, country
