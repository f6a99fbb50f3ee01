-- Rows and revenue at the raw booking, fact and mart stages.
SELECT 'raw_booking' AS stage, count(*) AS rows, CAST(NULL AS BIGINT) AS revenue_baht FROM raw_booking
UNION ALL SELECT 'booking_with_flight', count(*), CAST(sum(price_baht * quantity) AS BIGINT) FROM {fact}
UNION ALL SELECT 'booking_mart', count(*), CAST(sum(price_baht * quantity) AS BIGINT) FROM {mart}
