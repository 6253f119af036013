WITH g AS (
  SELECT o.customer_id, o.order_date,
         lag(o.order_date) OVER (PARTITION BY o.customer_id ORDER BY o.order_date) AS prev
  FROM order_line o),
best AS (
  SELECT customer_id, arg_max(order_date, (date_diff('day', prev, order_date), -epoch(order_date))) AS d,
         max(date_diff('day', prev, order_date)) AS gap
  FROM g WHERE prev IS NOT NULL GROUP BY 1)
SELECT b.customer_id AS "CustomerID", c.first_name AS "FirstName", c.last_name AS "LastName",
       n.country_name AS "Country", b.d AS "OrderDate", CAST(b.d - INTERVAL (b.gap) DAY AS DATE) AS "PreviousOrderDate",
       CAST(b.gap AS DOUBLE) AS "MaxDaysWithoutOrder"
FROM best b JOIN customer_dim c ON c.customer_id = b.customer_id
JOIN country_dim n ON n.country_id = c.country_id
