WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn FROM order_feed) x WHERE rn = 1),
pl AS (SELECT * FROM e WHERE status = 'placed' AND customer_id IS NOT NULL)
SELECT r.region_name AS "Region", CAST(count(*) AS BIGINT) AS "Events", CAST(sum(pl.quantity) AS BIGINT) AS "Units",
       CAST(round(sum(p.unit_price * pl.quantity), 2) AS DOUBLE) AS "Sales"
FROM pl JOIN product_dim p ON p.product_id = pl.product_id JOIN customer_dim c ON c.customer_id = pl.customer_id
JOIN country_dim n ON n.country_id = c.country_id JOIN region_dim r ON r.region_id = n.region_id GROUP BY 1
