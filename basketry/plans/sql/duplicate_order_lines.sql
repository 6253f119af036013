SELECT customer_id, product_id, order_date, quantity, CAST(count(*) AS BIGINT) AS copies, min(order_id) AS first_order_id
FROM order_line GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
