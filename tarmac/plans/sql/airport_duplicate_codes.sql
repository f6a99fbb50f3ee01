-- Airport codes listed more than once after cleaning.
WITH a AS (
  SELECT airport_code, airport_name, city_name, country_code
  FROM raw_airport WHERE country_code IS NOT NULL
)
SELECT airport_code, count(*) AS listings,
       list_sort(coalesce(list(airport_name) FILTER (WHERE airport_name IS NOT NULL), [])) AS airport_names
FROM a GROUP BY airport_code HAVING count(*) >= 2
