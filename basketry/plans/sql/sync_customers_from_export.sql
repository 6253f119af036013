WITH countries AS (SELECT country_name, max(country_id) AS country_id FROM country_dim GROUP BY 1),
     lines AS (SELECT line_id, split_part(name, ' ', 1) AS f,
                      CASE WHEN name LIKE '% %' THEN substr(name, strpos(name, ' ') + 1) ELSE '' END AS l,
                      c.country_id, coalesce(address, '') AS address, coalesce(city, '') AS city
               FROM sales_export JOIN countries c ON country = country_name WHERE name IS NOT NULL),
     latest AS (SELECT f, l, country_id, max(line_id) AS line_id, arg_max(address, line_id) AS address,
                       arg_max(city, line_id) AS city FROM lines GROUP BY 1, 2, 3),
     holders AS (SELECT first_name AS f, last_name AS l, country_id, max(customer_id) AS customer_id
                 FROM customer_dim GROUP BY 1, 2, 3),
     updates AS (SELECT * FROM latest JOIN holders USING (f, l, country_id)),
     used AS (SELECT greatest((SELECT coalesce(max(customer_id), 0) FROM customer_dim),
                              (SELECT coalesce(max(customer_id), 0) FROM order_line),
                              (SELECT coalesce(max(customer_id), 0) FROM order_feed)) AS top)
SELECT c.customer_id, first_name, last_name, CASE WHEN u.f IS NULL THEN c.address ELSE u.address END,
       CASE WHEN u.f IS NULL THEN c.city ELSE u.city END, c.country_id,
       CASE WHEN u.f IS NOT NULL AND (u.address IS DISTINCT FROM c.address OR u.city IS DISTINCT FROM c.city)
            THEN 'updated' ELSE 'unchanged' END
FROM customer_dim c LEFT JOIN updates u
  ON u.customer_id = c.customer_id AND u.f = first_name AND u.l = last_name AND u.country_id = c.country_id
UNION ALL
SELECT top + row_number() OVER (ORDER BY f || ' ' || l, line_id), f, l, address, city, country_id, 'added'
FROM latest ANTI JOIN holders USING (f, l, country_id), used
