SELECT p.product_id, p.product_name, CAST(count(o.order_id) AS BIGINT) AS lines, CAST(coalesce(sum(o.quantity), 0) AS BIGINT) AS units
FROM product_dim p LEFT JOIN order_line o ON o.product_id = p.product_id WHERE p.unit_price IS NULL GROUP BY 1, 2
