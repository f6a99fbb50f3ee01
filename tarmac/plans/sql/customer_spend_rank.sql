-- Each customer's spend and rank within their country over mart rows.
WITH spend AS (
  SELECT customer_id, cus_country_code, count(*) AS bookings,
         CAST(coalesce(sum(price_baht * quantity), 0) AS BIGINT) AS spend_baht
  FROM {mart} GROUP BY customer_id, cus_country_code
)
SELECT customer_id, cus_country_code, bookings, spend_baht,
       CAST(rank() OVER (PARTITION BY cus_country_code ORDER BY spend_baht DESC) AS INTEGER) AS rank_in_country
FROM spend
