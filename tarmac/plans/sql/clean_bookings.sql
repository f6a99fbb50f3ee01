-- Every booking with its booking time parsed.
SELECT booking_id,
       CASE WHEN regexp_full_match(trim(booking_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(trim(booking_timestamp), 1, 4) <> '0000'
            THEN try_cast(trim(booking_timestamp) AS TIMESTAMP) END AS booking_timestamp,
       flight_id, customer_id, quantity
FROM raw_booking
