WITH l AS (
  SELECT o.*, p.product_name, p.unit_price, p.unit_price * o.quantity AS amount
  FROM order_line o JOIN product_dim p ON p.product_id = o.product_id)

SELECT c.first_name || ' ' || c.last_name AS "Name", CAST(round(sum(amount), 2) AS DOUBLE) AS "Total"
FROM l JOIN customer_dim c ON c.customer_id = l.customer_id
GROUP BY 1
