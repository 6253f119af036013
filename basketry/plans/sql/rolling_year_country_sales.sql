WITH s AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.quantity,
         p.product_name, p.unit_price, p.category_id, p.unit_price * o.quantity AS amount,
         c.first_name, c.last_name, c.city, c.country_id, n.country_name, n.region_id, r.region_name
  FROM order_line o
  JOIN product_dim p ON p.product_id = o.product_id
  JOIN customer_dim c ON c.customer_id = o.customer_id
  JOIN country_dim n ON n.country_id = c.country_id
  JOIN region_dim r ON r.region_id = n.region_id)
, q AS (SELECT country_name AS c, 4 * year(order_date) + quarter(order_date) - 1 AS qi, sum(amount) AS v FROM s GROUP BY 1, 2)
SELECT a.c AS "Country", CAST(a.qi // 4 AS BIGINT) AS "Year", CAST(a.qi % 4 + 1 AS INTEGER) AS "Quarter",
       CAST(round(a.v, 2) AS DOUBLE) AS "Sales", CAST(round(sum(b.v), 2) AS DOUBLE) AS "Trailing4"
FROM q a JOIN q b ON b.c = a.c AND b.qi BETWEEN a.qi - 3 AND a.qi
GROUP BY a.c, a.qi, a.v
