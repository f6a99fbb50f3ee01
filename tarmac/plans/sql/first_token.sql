-- First whitespace-separated word of each customer's first name.
SELECT customer_id, first_name, nullif(regexp_extract(first_name, '([^ \t\n\r\f\v]+)', 1), '') AS first_word
FROM raw_customer
