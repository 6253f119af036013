WITH items AS (SELECT DISTINCT customer_id, order_date, product_id FROM order_line
               WHERE product_id IN (SELECT product_id FROM product_dim)),
     total AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, order_date FROM items)),
     alone AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
     pairs AS (SELECT a.product_id AS one, b.product_id AS other, count(*) AS n
               FROM items a JOIN items b ON a.customer_id IS NOT DISTINCT FROM b.customer_id
                 AND a.order_date IS NOT DISTINCT FROM b.order_date AND a.product_id <> b.product_id
               GROUP BY ALL)
SELECT p.one, x.product_name, p.other, y.product_name, p.n, p.n / t.n::DOUBLE, p.n / a.n::DOUBLE,
       p.n / a.n::DOUBLE / (b.n / t.n::DOUBLE)
FROM pairs p, total t, alone a, alone b, product_dim x, product_dim y
WHERE p.n * 1000 >= t.n AND a.product_id = p.one AND b.product_id = p.other
  AND x.product_id = p.one AND y.product_id = p.other
