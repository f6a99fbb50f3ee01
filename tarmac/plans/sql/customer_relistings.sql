-- Customer ids listed more than once, with their number of distinct versions.
SELECT customer_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT customer_id, first_name, last_name, email, phone, country_code, count(*) AS n
      FROM raw_customer GROUP BY ALL) v
GROUP BY customer_id HAVING sum(n) >= 2
