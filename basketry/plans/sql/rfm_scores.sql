WITH l AS (
  SELECT o.*, p.product_name, p.unit_price, p.unit_price * o.quantity AS amount
  FROM order_line o JOIN product_dim p ON p.product_id = o.product_id)
, m AS (SELECT max(order_date) AS d FROM l),
c AS (SELECT customer_id, date_diff('day', max(order_date), (SELECT d FROM m)) AS rec, count(DISTINCT order_date) AS fr,
             coalesce(sum(amount), 0) AS mon FROM l GROUP BY 1),
n AS (SELECT count(*) AS n FROM c)
SELECT customer_id AS "CustomerID", CAST(rec AS BIGINT) AS "Recency", CAST(fr AS BIGINT) AS "Frequency",
       CAST(round(mon, 2) AS DOUBLE) AS "Monetary",
       CAST(floor(5 * (row_number() OVER (ORDER BY rec DESC, customer_id) - 1) / (SELECT n FROM n)) + 1 AS INTEGER) AS "RScore",
       CAST(floor(5 * (row_number() OVER (ORDER BY fr, customer_id) - 1) / (SELECT n FROM n)) + 1 AS INTEGER) AS "FScore",
       CAST(floor(5 * (row_number() OVER (ORDER BY mon, customer_id) - 1) / (SELECT n FROM n)) + 1 AS INTEGER) AS "MScore"
FROM c
