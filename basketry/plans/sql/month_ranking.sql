WITH l AS (
  SELECT o.*, p.product_name, p.unit_price, p.unit_price * o.quantity AS amount
  FROM order_line o JOIN product_dim p ON p.product_id = o.product_id)
, m AS (SELECT strftime(order_date, '%B') AS "Month", CAST(sum(round(amount, 0)) AS DOUBLE) AS "Total" FROM l GROUP BY 1)
SELECT *, CAST(rank() OVER (ORDER BY "Total" DESC NULLS LAST) AS BIGINT) AS "TotalRank" FROM m
