-- Customers as they are, under the six-column schema.
SELECT customer_id, first_name, last_name, email, phone, country_code FROM raw_customer
