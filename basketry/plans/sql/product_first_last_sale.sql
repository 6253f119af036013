SELECT p.product_id AS "ProductID", p.product_name AS "ProductName", min(o.order_date) AS "FirstSale",
       max(o.order_date) AS "LastSale", CAST(sum(o.quantity) AS BIGINT) AS "Units", CAST(count(DISTINCT o.customer_id) AS BIGINT) AS "Customers"
FROM order_line o JOIN product_dim p ON p.product_id = o.product_id GROUP BY 1, 2
