-- Country name and ISO field.
SELECT country, iso_codes FROM raw_country
