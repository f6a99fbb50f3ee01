-- Flights inside, below and above their class's fare band per raw class value.
WITH r AS (
  SELECT flight_class, price_baht,
         CASE flight_class WHEN 'Economy' THEN 1000 WHEN 'Business' THEN 10000 WHEN 'First' THEN 30000 END AS lo,
         CASE flight_class WHEN 'Economy' THEN 30000 WHEN 'Business' THEN 100000 WHEN 'First' THEN 200000 END AS hi
  FROM raw_flight
)
SELECT flight_class, count(*) AS flights,
       count(*) FILTER (WHERE price_baht BETWEEN lo AND hi) AS in_band,
       count(*) FILTER (WHERE price_baht < lo) AS below_band,
       count(*) FILTER (WHERE price_baht > hi) AS above_band,
       count(*) FILTER (WHERE price_baht IS NULL) AS null_price
FROM r GROUP BY flight_class
