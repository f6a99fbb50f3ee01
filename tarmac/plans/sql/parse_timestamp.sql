-- Departure time text with its parsed value.
SELECT flight_id, departing_timestamp, CASE WHEN regexp_full_match(trim(departing_timestamp), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?') AND substr(trim(departing_timestamp), 1, 4) <> '0000' THEN try_cast(trim(departing_timestamp) AS TIMESTAMP) END AS departing_at FROM raw_flight
