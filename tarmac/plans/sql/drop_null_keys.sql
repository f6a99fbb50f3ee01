-- Airport rows with a country code.
SELECT * FROM raw_airport WHERE country_code IS NOT NULL
