-- For each destination, the ten others that share most of its customers.
WITH belongs AS MATERIALIZED (
  SELECT DISTINCT customer_id, destination_airport AS place FROM {fact} WHERE customer_id IS NOT NULL
), size AS (
  SELECT place, count(*) AS n FROM belongs GROUP BY place
), shared AS (
  SELECT x.place, y.place AS other, count(*) AS customers
  FROM belongs AS x JOIN belongs AS y ON x.customer_id = y.customer_id AND x.place <> y.place
  GROUP BY x.place, y.place
), scored AS (
  SELECT s.place, s.other, s.customers, s.customers / (a.n + b.n - s.customers) AS similarity
  FROM shared AS s JOIN size AS a ON a.place = s.place JOIN size AS b ON b.place = s.other
)
SELECT place AS destination_airport, CAST(row_number() OVER (PARTITION BY place ORDER BY similarity DESC, other) AS INTEGER) AS rank,
       other AS also_airport, customers, similarity
FROM scored QUALIFY rank <= 10
