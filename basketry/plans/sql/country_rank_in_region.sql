WITH s AS (
  SELECT o.order_id, o.customer_id, o.product_id, o.order_date, o.quantity,
         p.product_name, p.unit_price, p.category_id, p.unit_price * o.quantity AS amount,
         c.first_name, c.last_name, c.city, c.country_id, n.country_name, n.region_id, r.region_name
  FROM order_line o
  JOIN product_dim p ON p.product_id = o.product_id
  JOIN customer_dim c ON c.customer_id = o.customer_id
  JOIN country_dim n ON n.country_id = c.country_id
  JOIN region_dim r ON r.region_id = n.region_id)
, t AS (SELECT region_name AS "Region", country_name AS "Country",
                CAST(round(sum(amount), 0) AS DOUBLE) AS "CountryTotal" FROM s GROUP BY 1, 2)
SELECT *, CAST(rank() OVER (PARTITION BY "Region" ORDER BY "CountryTotal" DESC NULLS LAST) AS BIGINT) AS "CountryRegionalRank" FROM t
