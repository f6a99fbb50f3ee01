-- City geo ids with the text \N turned into null.
SELECT airport_code, nullif(city_name_geo_name_id, '\N') AS city_name_geo_name_id FROM raw_airport
