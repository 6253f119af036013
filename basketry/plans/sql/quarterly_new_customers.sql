WITH k AS (SELECT o.*, n.country_name FROM order_line o JOIN customer_dim c ON c.customer_id = o.customer_id
                JOIN country_dim n ON n.country_id = c.country_id)
, f AS (SELECT customer_id, country_name, min(order_date) AS d FROM k GROUP BY 1, 2)
SELECT country_name AS "Country", CAST(year(d) AS BIGINT) AS "Year", 'Q' || CAST(quarter(d) AS VARCHAR) AS "Quarter",
       CAST(count(*) AS BIGINT) AS "NewCustomers" FROM f GROUP BY 1, 2, 3
