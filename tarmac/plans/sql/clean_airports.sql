-- Airports with a country code, geo ids typed as whole numbers.
SELECT airport_code, airport_name, city_name, country_code,
       try_cast(nullif(regexp_extract(nullif(city_name_geo_name_id, '\N'), '^([+-]?[0-9]+)([.]0*)?$', 1), '') AS BIGINT) AS city_name_geo_name_id,
       try_cast(nullif(regexp_extract(country_name_geo_name_id, '^([+-]?[0-9]+)([.]0*)?$', 1), '') AS BIGINT) AS country_name_geo_name_id
FROM raw_airport
WHERE country_code IS NOT NULL
