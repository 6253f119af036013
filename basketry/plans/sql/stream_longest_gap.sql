WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn FROM order_feed) x WHERE rn = 1),
pl AS (SELECT * FROM e WHERE status = 'placed' AND customer_id IS NOT NULL)
, g AS (SELECT customer_id, order_ts, epoch_us(order_ts) - epoch_us(lag(order_ts) OVER (PARTITION BY customer_id ORDER BY order_ts, event_id)) AS gap FROM pl)
SELECT customer_id, CAST(count(*) AS BIGINT) AS "Events", CAST(max(gap) / 60000000.0 AS DOUBLE) AS "MaxGapMinutes", max(order_ts) AS "LastOrder"
FROM g GROUP BY 1 HAVING count(*) >= 2
