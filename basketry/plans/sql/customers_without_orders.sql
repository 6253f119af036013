SELECT customer_id AS "CustomerID", first_name AS "FirstName", last_name AS "LastName", country_id AS "CountryID"
FROM customer_dim c WHERE NOT EXISTS (SELECT 1 FROM order_line o WHERE o.customer_id = c.customer_id)
