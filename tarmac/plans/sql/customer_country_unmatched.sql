-- Customer rows whose country code matches no cleaned country code.
WITH c AS (
  SELECT country,
         CASE WHEN regexp_matches(iso_codes, '^[A-Za-z0-9_]{2}') THEN substr(iso_codes, 1, 2) END AS iso_code_2_digits
  FROM raw_country
)
SELECT customer_id, country_code FROM raw_customer
WHERE country_code IS NULL
   OR country_code NOT IN (SELECT iso_code_2_digits FROM c WHERE iso_code_2_digits IS NOT NULL)
