WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn FROM order_feed) x WHERE rn = 1),
pl AS (SELECT * FROM e WHERE status = 'placed' AND customer_id IS NOT NULL)
SELECT time_bucket(INTERVAL 1 HOUR, pl.order_ts) AS window_start, CAST(count(*) AS BIGINT) AS "Events",
       CAST(sum(pl.quantity) AS BIGINT) AS "Units", CAST(round(sum(p.unit_price * pl.quantity), 2) AS DOUBLE) AS "Sales"
FROM pl LEFT JOIN product_dim p ON p.product_id = pl.product_id
WHERE pl.received_ts <= pl.order_ts + INTERVAL 1 HOUR GROUP BY 1
