-- Country names with the two-letter code at the start of the ISO field.
SELECT country,
       CASE WHEN regexp_matches(iso_codes, '^[A-Za-z0-9_]{2}') THEN substr(iso_codes, 1, 2) END AS iso_code_2_digits
FROM raw_country
