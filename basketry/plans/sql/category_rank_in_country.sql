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
, t AS (SELECT country_name AS "Country", category_name AS "ProductCategory", CAST(round(sum(amount), 2) AS DOUBLE) AS "Sales" FROM s GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY "Country" ORDER BY "Sales" DESC NULLS LAST) AS BIGINT) AS "Rank" FROM t
