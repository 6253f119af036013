WITH s AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.quantity,
         p.product_name, p.unit_price, p.category_id, p.unit_price * o.quantity AS amount,
         c.first_name, c.last_name, c.city, c.country_id, n.country_name, n.region_id, r.region_name
  FROM order_line o
  JOIN product_dim p ON p.product_id = o.product_id
  JOIN customer_dim c ON c.customer_id = o.customer_id
  JOIN country_dim n ON n.country_id = c.country_id
  JOIN region_dim r ON r.region_id = n.region_id)
, y AS (SELECT country_name AS c, year(order_date) AS yr, sum(amount) AS v FROM s GROUP BY 1, 2)
SELECT a.c AS "Country", CAST(a.yr AS BIGINT) AS "Year", CAST(round(a.v, 2) AS DOUBLE) AS "Sales",
       CAST(round(b.v, 2) AS DOUBLE) AS "PrevSales",
       CASE WHEN b.v IS NULL OR b.v = 0 THEN NULL ELSE CAST(a.v - b.v AS DOUBLE) / CAST(b.v AS DOUBLE) END AS "Growth"
FROM y a LEFT JOIN y b ON b.c = a.c AND b.yr = a.yr - 1
