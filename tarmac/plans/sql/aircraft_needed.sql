-- The most by which departures ever exceed arrivals at each airport, and the first moment of it.
WITH flown AS MATERIALIZED (
  SELECT DISTINCT flight_id, departure_airport, destination_airport, departing_timestamp, duration_hours
  FROM {flight} WHERE departing_timestamp IS NOT NULL AND duration_hours IS NOT NULL
), moment AS (
  SELECT airport_code, event_time, sum(leaves) AS departures, sum(1 - leaves) AS arrivals
  FROM (
    SELECT departure_airport AS airport_code, departing_timestamp AS event_time, 1 AS leaves FROM flown
    UNION ALL
    SELECT destination_airport, departing_timestamp + to_hours(duration_hours), 0 FROM flown
  ) GROUP BY airport_code, event_time
), running AS (
  SELECT *, sum(departures - arrivals) OVER (PARTITION BY airport_code ORDER BY event_time) AS missing FROM moment
)
SELECT airport_code, CAST(sum(departures) AS BIGINT) AS departures, CAST(sum(arrivals) AS BIGINT) AS arrivals,
       CAST(greatest(max(missing), 0) AS BIGINT) AS aircraft,
       CASE WHEN max(missing) > 0 THEN first(event_time ORDER BY missing DESC, event_time) END AS peak_timestamp
FROM running GROUP BY airport_code
