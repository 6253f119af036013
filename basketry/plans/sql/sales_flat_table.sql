SELECT o.order_id, o.order_date, o.customer_id, first_name || ' ' || last_name, city, country_name, region_name,
       category_name, product_name, unit_price::DOUBLE, quantity, (unit_price * quantity)::DOUBLE
FROM order_line o JOIN product_dim USING (product_id) JOIN category_dim USING (category_id)
JOIN customer_dim c USING (customer_id) JOIN country_dim USING (country_id) JOIN region_dim USING (region_id)
