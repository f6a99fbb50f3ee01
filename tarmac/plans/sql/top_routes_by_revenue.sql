-- Airport pairs ranked by revenue, ties at tenth place kept.
WITH routes AS (
  SELECT departure_airport, destination_airport, CAST(sum(price_baht * quantity) AS BIGINT) AS revenue_baht
  FROM {mart} GROUP BY departure_airport, destination_airport
), ranked AS (
  SELECT CAST(rank() OVER (ORDER BY revenue_baht DESC) AS INTEGER) AS rank, departure_airport, destination_airport, revenue_baht
  FROM routes WHERE revenue_baht IS NOT NULL
)
SELECT * FROM ranked WHERE rank <= 10
