-- Customers after a Parquet round trip.
SELECT * FROM raw_customer
