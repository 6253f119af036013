WITH k AS (SELECT o.*, n.country_name FROM order_line o JOIN customer_dim c ON c.customer_id = o.customer_id
                JOIN country_dim n ON n.country_id = c.country_id)
SELECT country_name AS "Country", CAST(year(order_date) AS BIGINT) AS "Year", CAST(month(order_date) AS INTEGER) AS "Month",
       CAST(count(DISTINCT customer_id) AS BIGINT) AS "ActiveCustomers", CAST(count(*) AS BIGINT) AS "Lines"
FROM k GROUP BY 1, 2, 3
