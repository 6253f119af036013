WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn FROM order_feed) x WHERE rn = 1),
pl AS (SELECT * FROM e WHERE status = 'placed' AND customer_id IS NOT NULL)
, u AS (SELECT CAST(timezone('UTC', order_ts) AS DATE) AS day, product_id, CAST(sum(quantity) AS BIGINT) AS "Units" FROM pl GROUP BY 1, 2)
SELECT u.day, u.product_id, p.product_name AS "ProductName", u."Units", u."Rank" FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY day ORDER BY "Units" DESC) AS BIGINT) AS "Rank" FROM u) u
LEFT JOIN product_dim p ON p.product_id = u.product_id WHERE u."Rank" <= 3
