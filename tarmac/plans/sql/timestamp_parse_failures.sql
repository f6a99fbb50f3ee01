-- Non-null departure and booking time texts that do not parse.
SELECT 'raw_flight' AS source, flight_id AS row_id, departing_timestamp AS raw_text FROM raw_flight
WHERE departing_timestamp IS NOT NULL AND (CASE WHEN regexp_full_match(trim(departing_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(trim(departing_timestamp), 1, 4) <> '0000' THEN try_cast(trim(departing_timestamp) AS TIMESTAMP) END) IS NULL
UNION ALL
SELECT 'raw_booking', booking_id, booking_timestamp FROM raw_booking
WHERE booking_timestamp IS NOT NULL AND (CASE WHEN regexp_full_match(trim(booking_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(trim(booking_timestamp), 1, 4) <> '0000' THEN try_cast(trim(booking_timestamp) AS TIMESTAMP) END) IS NULL
