-- Bookings on more than one mart row.
SELECT booking_id, count(*) AS mart_rows FROM {mart} GROUP BY booking_id HAVING count(*) >= 2
