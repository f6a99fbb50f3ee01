-- Bookings, seats and revenue per departure year on domestic and international routes.
SELECT CAST(year(departing_timestamp) AS INTEGER) AS year,
       CASE WHEN dep_country_code = des_country_code THEN 'domestic' ELSE 'international' END AS route_type,
       count(*) AS bookings, CAST(sum(quantity) AS BIGINT) AS seats,
       CAST(sum(price_baht * quantity) AS BIGINT) AS revenue_baht
FROM {mart} GROUP BY 1, 2
