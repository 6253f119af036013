SELECT coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS "Name", CAST(count(*) AS BIGINT) AS customers, max(customer_id) AS winning_id
FROM customer_dim GROUP BY 1 HAVING count(*) > 1
