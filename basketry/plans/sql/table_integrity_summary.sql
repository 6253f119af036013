SELECT
  (SELECT count(*) FROM order_line) AS order_lines,
  (SELECT count(*) FROM customer_dim) AS customers,
  (SELECT count(*) FROM product_dim) AS products,
  (SELECT count(*) FROM order_line o WHERE o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customer_dim c WHERE c.customer_id = o.customer_id)) AS dangling_customer,
  (SELECT count(*) FROM order_line o WHERE o.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.product_id = o.product_id)) AS dangling_product,
  (SELECT count(*) FROM customer_dim c WHERE c.country_id IS NULL OR NOT EXISTS (SELECT 1 FROM country_dim n WHERE n.country_id = c.country_id)) AS dangling_country,
  (SELECT count(*) FROM product_dim p WHERE p.category_id IS NULL OR NOT EXISTS (SELECT 1 FROM category_dim g WHERE g.category_id = p.category_id)) AS dangling_category,
  (SELECT count(*) FROM country_dim n WHERE n.region_id IS NULL OR NOT EXISTS (SELECT 1 FROM region_dim r WHERE r.region_id = n.region_id)) AS dangling_region,
  ((SELECT count(order_id) - count(DISTINCT order_id) FROM order_line) + (SELECT count(customer_id) - count(DISTINCT customer_id) FROM customer_dim)
   + (SELECT count(product_id) - count(DISTINCT product_id) FROM product_dim) + (SELECT count(category_id) - count(DISTINCT category_id) FROM category_dim)
   + (SELECT count(country_id) - count(DISTINCT country_id) FROM country_dim) + (SELECT count(region_id) - count(DISTINCT region_id) FROM region_dim)) AS duplicate_ids
