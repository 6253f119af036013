WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn FROM order_feed) x WHERE rn = 1),
pl AS (SELECT * FROM e WHERE status = 'placed' AND customer_id IS NOT NULL)
SELECT CAST(timezone('UTC', order_ts) AS DATE) AS day, CAST(count(*) AS BIGINT) AS "Events",
       CAST(count(*) FILTER (WHERE status = 'cancelled') AS BIGINT) AS "Cancelled",
       CAST(count(*) FILTER (WHERE status = 'cancelled') AS DOUBLE) / count(*) AS "Rate"
FROM e GROUP BY 1
