WITH s AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.quantity,
         p.product_name, p.unit_price, g.category_name, p.unit_price * o.quantity AS amount,
         c.city, n.country_name, r.region_name
  FROM order_line o
  JOIN product_dim p ON p.product_id = o.product_id
  JOIN category_dim g ON g.category_id = p.category_id
  JOIN customer_dim c ON c.customer_id = o.customer_id
  JOIN country_dim n ON n.country_id = c.country_id
  JOIN region_dim r ON r.region_id = n.region_id)
, y AS (SELECT max(year(order_date)) AS y FROM s)
SELECT CAST(year(order_date) AS BIGINT) AS "Year", 'Q' || CAST(quarter(order_date) AS VARCHAR) AS "Quarter",
       CAST(round(sum(amount), 2) AS DOUBLE) AS "Sales"
FROM s, y WHERE year(order_date) BETWEEN y.y - 2 AND y.y GROUP BY 1, 2
