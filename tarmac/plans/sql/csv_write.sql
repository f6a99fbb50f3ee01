-- Bookings after a text round trip: empty text comes back as null.
SELECT booking_id, nullif(booking_timestamp, '') AS booking_timestamp, flight_id, customer_id, quantity FROM raw_booking
