-- The airport export without coordinates and country name.
SELECT airport_code, airport_name, city_name, country_code, city_name_geo_name_id, country_name_geo_name_id FROM raw_airport
