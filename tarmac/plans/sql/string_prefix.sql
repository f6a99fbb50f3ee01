-- First two characters of each country's ISO field.
SELECT row_index, substr(iso_codes, 1, 2) AS iso_prefix FROM raw_country
