-- Booking ids on more than one raw row, with their number of distinct versions.
SELECT booking_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM (SELECT booking_id, booking_timestamp, flight_id, customer_id, quantity, count(*) AS n
      FROM raw_booking GROUP BY ALL) v
GROUP BY booking_id HAVING sum(n) >= 2
