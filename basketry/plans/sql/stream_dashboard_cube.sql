WITH events AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_ts) AS rn FROM order_feed) x WHERE rn = 1),
     lines AS (SELECT customer_id, product_id, order_date, quantity FROM order_line
               UNION ALL
               SELECT customer_id, product_id, CAST(order_ts AT TIME ZONE 'UTC' AS DATE), quantity FROM events
               WHERE status = 'placed' AND customer_id IS NOT NULL)
SELECT region_name, country_name, city, category_name, product_name, year(order_date), 'Q' || quarter(order_date),
       count(*), sum(quantity), sum(unit_price * quantity)::DOUBLE
FROM lines JOIN product_dim USING (product_id) JOIN category_dim USING (category_id)
JOIN customer_dim USING (customer_id) JOIN country_dim USING (country_id) JOIN region_dim USING (region_id)
GROUP BY ALL
