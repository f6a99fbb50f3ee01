-- Two-letter codes carried by more than one cleaned country row.
WITH c AS (
  SELECT country,
         CASE WHEN regexp_matches(iso_codes, '^[A-Za-z0-9_]{2}') THEN substr(iso_codes, 1, 2) END AS iso_code_2_digits
  FROM raw_country
)
SELECT iso_code_2_digits, count(*) AS countries,
       list_sort(coalesce(list(country) FILTER (WHERE country IS NOT NULL), [])) AS names
FROM c WHERE iso_code_2_digits IS NOT NULL GROUP BY iso_code_2_digits HAVING count(*) >= 2
