SELECT customer_id AS "CustomerID", min(order_date) AS "FirstOrder", max(order_date) AS "LastOrder",
       CAST(count(DISTINCT order_date) AS BIGINT) AS "OrderDays", CAST(count(*) AS BIGINT) AS "Lines", CAST(sum(quantity) AS BIGINT) AS "Units"
FROM order_line GROUP BY 1
