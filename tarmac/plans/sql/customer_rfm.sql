-- Every customer's recency, frequency and spend, scored by the fifths of customers below them.
WITH customer AS (
  SELECT customer_id, max(booking_timestamp) AS last_booking, count(*) AS bookings,
         CAST(coalesce(sum(price_baht * quantity), 0) AS BIGINT) AS spend_baht
  FROM {fact} WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT *,
       1 + 5 * (rank() OVER (ORDER BY last_booking) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY bookings) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY spend_baht) - 1) // count(*) OVER () AS spend_score
FROM customer
