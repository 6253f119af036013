SELECT n.country_name AS "Country", CAST(round(sum(p.unit_price * o.quantity), 0) AS DOUBLE) AS "CountryTotal"
FROM order_line o JOIN product_dim p ON p.product_id = o.product_id
JOIN customer_dim c ON c.customer_id = o.customer_id
JOIN country_dim n ON n.country_id = c.country_id
GROUP BY 1
