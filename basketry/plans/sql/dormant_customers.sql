WITH l AS (SELECT customer_id, max(order_date) AS last FROM order_line GROUP BY 1),
m AS (SELECT max(order_date) AS d FROM order_line)
SELECT c.customer_id AS "CustomerID", c.first_name AS "FirstName", c.last_name AS "LastName", n.country_name AS "Country",
       l.last AS "LastOrder", CAST(date_diff('day', l.last, m.d) AS BIGINT) AS "DaysSince"
FROM l JOIN customer_dim c ON c.customer_id = l.customer_id LEFT JOIN country_dim n ON n.country_id = c.country_id, m
WHERE date_diff('day', l.last, m.d) > 180
