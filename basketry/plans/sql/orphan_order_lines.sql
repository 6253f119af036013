SELECT o.order_id, o.customer_id, o.product_id,
       CASE WHEN c.customer_id IS NULL AND p.product_id IS NULL THEN 'both' WHEN c.customer_id IS NULL THEN 'customer' ELSE 'product' END AS missing
FROM order_line o LEFT JOIN (SELECT DISTINCT customer_id FROM customer_dim) c ON c.customer_id = o.customer_id
LEFT JOIN (SELECT DISTINCT product_id FROM product_dim) p ON p.product_id = o.product_id
WHERE c.customer_id IS NULL OR p.product_id IS NULL
