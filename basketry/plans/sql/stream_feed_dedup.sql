WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn FROM order_feed) x WHERE rn = 1),
pl AS (SELECT * FROM e WHERE status = 'placed' AND customer_id IS NOT NULL)
SELECT event_id, customer_id, product_id, quantity, status, order_ts, received_ts FROM e
