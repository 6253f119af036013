WITH d AS (SELECT DISTINCT customer_id, order_date FROM order_line),
g AS (SELECT customer_id, date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap FROM d)
SELECT customer_id AS "CustomerID", CAST(count(*) AS BIGINT) AS "Gaps", CAST(avg(gap) AS DOUBLE) AS "AvgGap",
       CAST(median(gap) AS DOUBLE) AS "MedianGap", CAST(max(gap) AS BIGINT) AS "MaxGap"
FROM g WHERE gap IS NOT NULL GROUP BY 1
