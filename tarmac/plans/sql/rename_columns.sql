-- The country list with iso_codes renamed.
SELECT row_index, country, country_code, iso_codes AS iso_code_2_digits, population, area_km2 FROM raw_country
