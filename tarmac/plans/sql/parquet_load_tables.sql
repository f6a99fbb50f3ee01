-- Row counts of the five landed tables.
SELECT 'raw_flight' AS table_name, count(*) AS rows FROM raw_flight UNION ALL SELECT 'raw_booking' AS table_name, count(*) AS rows FROM raw_booking UNION ALL SELECT 'raw_customer' AS table_name, count(*) AS rows FROM raw_customer UNION ALL SELECT 'raw_airport' AS table_name, count(*) AS rows FROM raw_airport UNION ALL SELECT 'raw_country' AS table_name, count(*) AS rows FROM raw_country
