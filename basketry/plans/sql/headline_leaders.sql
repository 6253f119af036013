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
, city AS (SELECT 'city' AS "Dimension", country_name AS "Country", city AS "Value", CAST(round(sum(amount), 2) AS DOUBLE) AS "Sales" FROM s GROUP BY 2, 3),
ctry AS (SELECT 'country', CAST(NULL AS VARCHAR), country_name, CAST(round(sum(amount), 2) AS DOUBLE) FROM s GROUP BY 3),
cat AS (SELECT 'category', CAST(NULL AS VARCHAR), category_name, CAST(round(sum(amount), 2) AS DOUBLE) FROM s GROUP BY 3),
prod AS (SELECT 'product', CAST(NULL AS VARCHAR), product_name, CAST(round(sum(amount), 2) AS DOUBLE) FROM s GROUP BY 3),
u AS (SELECT * FROM city UNION ALL SELECT * FROM ctry UNION ALL SELECT * FROM cat UNION ALL SELECT * FROM prod)
SELECT "Dimension", "Country", "Value", "Sales" FROM (
  SELECT *, rank() OVER (PARTITION BY "Dimension" ORDER BY "Sales" DESC NULLS LAST) AS rk FROM u) x WHERE rk = 1
