-- Mart rows: each fact row with both airports, their countries, the customer and its country.
WITH code AS (
  SELECT country AS name, substr(iso_codes, 1, 2) AS iso
  FROM raw_country WHERE regexp_matches(iso_codes, '^[A-Za-z0-9_]{2}')
),
place AS (
  SELECT airport_code, airport_name, city_name, country_code, name AS country_name
  FROM raw_airport, code WHERE country_code = iso
),
person AS (
  SELECT customer_id AS person_id, first_name, last_name, email, phone, country_code AS cus_country_code, name AS country
  FROM raw_customer, code WHERE country_code = iso
)
SELECT origin.airport_name AS dep_airport_name, origin.city_name AS dep_city_name, origin.country_code AS dep_country_code,
       target.airport_name AS des_airport_name, target.city_name AS des_city_name, target.country_code AS des_country_code,
       origin.country_name AS dep_country, target.country_name AS des_country,
       fact.*, person.* EXCLUDE (person_id)
FROM {fact}, place AS origin, place AS target, person
WHERE fact.departure_airport = origin.airport_code
  AND fact.destination_airport = target.airport_code
  AND fact.customer_id = person.person_id
