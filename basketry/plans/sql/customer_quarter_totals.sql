WITH l AS (
  SELECT o.*, p.product_name, p.unit_price, p.unit_price * o.quantity AS amount
  FROM order_line o JOIN product_dim p ON p.product_id = o.product_id)
, t AS (
  SELECT 'Q' || CAST(quarter(order_date) AS VARCHAR) AS "Quarter", CAST(year(order_date) AS BIGINT) AS "Year",
         customer_id AS "CustomerID", CAST(round(sum(amount), 0) AS DOUBLE) AS "Total"
  FROM l GROUP BY 1, 2, 3)
SELECT * FROM t
