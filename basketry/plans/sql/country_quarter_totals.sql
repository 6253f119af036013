WITH s AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.quantity,
         p.product_name, p.unit_price, p.category_id, p.unit_price * o.quantity AS amount,
         c.first_name, c.last_name, c.city, c.country_id, n.country_name, n.region_id, r.region_name
  FROM order_line o
  JOIN product_dim p ON p.product_id = o.product_id
  JOIN customer_dim c ON c.customer_id = o.customer_id
  JOIN country_dim n ON n.country_id = c.country_id
  JOIN region_dim r ON r.region_id = n.region_id)
SELECT country_name AS "Country", CAST(year(order_date) AS BIGINT) AS "Year", 'Q' || CAST(quarter(order_date) AS VARCHAR) AS "Quarter",
       CAST(round(sum(amount), 2) AS DOUBLE) AS "Sales" FROM s GROUP BY 1, 2, 3
