-- The landed booking table.
SELECT * FROM raw_booking
