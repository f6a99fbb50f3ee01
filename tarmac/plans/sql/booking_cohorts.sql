-- Customers of each first-booking month who booked again, per later month.
WITH active AS (
  SELECT DISTINCT customer_id, CAST(date_trunc('month', booking_timestamp) AS DATE) AS month
  FROM {fact} WHERE customer_id IS NOT NULL
), started AS (
  SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id
), sizes AS (
  SELECT cohort_month, count(*) AS cohort_customers FROM started GROUP BY cohort_month
)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_later,
       count(*) AS customers, cohort_customers, count(*) / cohort_customers AS share
FROM active JOIN started USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_customers
