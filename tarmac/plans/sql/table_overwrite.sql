-- The airport export read back from its table.
SELECT * FROM raw_airport
