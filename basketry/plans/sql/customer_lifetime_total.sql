WITH l AS (
  SELECT o.*, p.product_name, p.unit_price, p.unit_price * o.quantity AS amount
  FROM order_line o JOIN product_dim p ON p.product_id = o.product_id)
, who AS (
  SELECT max(customer_id) AS id FROM customer_dim
  WHERE first_name || ' ' || last_name = 'Tovarel Brimquist')
SELECT max('Tovarel Brimquist') AS "Name", CAST(round(sum(amount), 2) AS DOUBLE) AS "Total"
FROM l JOIN who ON l.customer_id = who.id
