SELECT g.category_name AS "ProductCategory", CAST(year(o.order_date) AS BIGINT) AS "Year",
       'Q' || CAST(quarter(o.order_date) AS VARCHAR) AS "Quarter",
       CAST(round(sum(p.unit_price * o.quantity), 2) AS DOUBLE) AS "Sales", CAST(sum(o.quantity) AS BIGINT) AS "Units"
FROM order_line o JOIN product_dim p ON p.product_id = o.product_id JOIN category_dim g ON g.category_id = p.category_id
GROUP BY 1, 2, 3
