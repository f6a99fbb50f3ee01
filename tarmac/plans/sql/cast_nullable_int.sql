-- Airport geo ids as whole numbers.
SELECT airport_code,
       try_cast(nullif(regexp_extract(city_name_geo_name_id, '^([+-]?[0-9]+)([.]0*)?$', 1), '') AS BIGINT) AS city_name_geo_name_id,
       try_cast(nullif(regexp_extract(country_name_geo_name_id, '^([+-]?[0-9]+)([.]0*)?$', 1), '') AS BIGINT) AS country_name_geo_name_id
FROM raw_airport
