WITH raw AS (
  SELECT *,
    coalesce(string_split(product_names, ';'), []::VARCHAR[]) AS pn,
    coalesce(string_split(product_categories, ';'), []::VARCHAR[]) AS pc,
    coalesce(string_split(category_descriptions, ';'), []::VARCHAR[]) AS cd,
    coalesce(string_split(unit_prices, ';'), []::VARCHAR[]) AS up,
    coalesce(string_split(quantities, ';'), []::VARCHAR[]) AS qt,
    coalesce(string_split(order_dates, ';'), []::VARCHAR[]) AS od
  FROM sales_export),
sized AS (SELECT *, len(pn) AS n FROM raw),
checked AS (
  SELECT *, CASE
    WHEN product_names IS NULL THEN NULL
    WHEN len(pc) < n OR len(up) < n OR len(qt) < n OR len(od) < n OR len(cd) < len(pc) THEN 'short_list'
    WHEN len(list_filter(list_slice(od, 1, n), lambda x: NOT (regexp_full_match(regexp_replace(x, '^\s+|\s+$', '', 'g'), '[0-9]{8}')
         AND try_strptime(regexp_replace(x, '^\s+|\s+$', '', 'g'), '%Y%m%d') IS NOT NULL))) > 0 THEN 'bad_date'
    WHEN len(list_filter(list_slice(qt, 1, n), lambda x: NOT (regexp_full_match(regexp_replace(x, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
         AND TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS INTEGER) IS NOT NULL))) > 0 THEN 'bad_quantity'
    WHEN len(list_filter(list_slice(up, 1, n), lambda x: NOT (regexp_full_match(regexp_replace(x, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         AND TRY_CAST(regexp_replace(x, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) IS NOT NULL))) > 0 THEN 'bad_price'
  END AS reason
  FROM sized),
valid AS (SELECT * FROM checked WHERE reason IS NULL),
items AS (
  SELECT line_id, pos, pn[pos] AS product_name, pc[pos] AS product_category, cd[pos] AS category_description,
         CAST(regexp_replace(up[pos], '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) AS unit_price,
         CAST(regexp_replace(qt[pos], '^\s+|\s+$', '', 'g') AS INTEGER) AS quantity,
         CAST(strptime(regexp_replace(od[pos], '^\s+|\s+$', '', 'g'), '%Y%m%d') AS DATE) AS order_date
  FROM (SELECT *, unnest(generate_series(1, n)) AS pos FROM valid WHERE n > 0)),
regions AS (
  SELECT CAST(row_number() OVER (ORDER BY r) AS BIGINT) AS "RegionID", r AS "Region"
  FROM (SELECT DISTINCT coalesce(region, '') AS r FROM valid)),
countries AS (
  SELECT CAST(row_number() OVER (ORDER BY c) AS BIGINT) AS "CountryID", c AS "Country", g."RegionID"
  FROM (SELECT coalesce(country, '') AS c, arg_min(coalesce(region, ''), line_id) AS r FROM valid GROUP BY 1) x
  JOIN regions g ON g."Region" = x.r),
people AS (
  SELECT line_id,
         CASE WHEN strpos(coalesce(name, ''), ' ') > 0 THEN substr(name, 1, strpos(name, ' ') - 1) ELSE coalesce(name, '') END AS first,
         CASE WHEN strpos(coalesce(name, ''), ' ') > 0 THEN substr(name, strpos(name, ' ') + 1) ELSE '' END AS last,
         coalesce(address, '') AS address, coalesce(city, '') AS city, coalesce(country, '') AS country
  FROM valid),
customers AS (
  SELECT CAST(row_number() OVER (ORDER BY first || ' ' || last, line_id) AS BIGINT) AS "CustomerID",
         first AS "FirstName", last AS "LastName", address AS "Address", city AS "City", c."CountryID", line_id
  FROM people p JOIN countries c ON c."Country" = p.country),
customer_lookup AS (SELECT "FirstName" || ' ' || "LastName" AS "FullName", max("CustomerID") AS "CustomerID" FROM customers GROUP BY 1),
category_items AS (
  SELECT line_id, pos, pc[pos] AS cat, cd[pos] AS descr
  FROM (SELECT *, unnest(generate_series(1, len(pc))) AS pos FROM valid WHERE len(pc) > 0)),
categories AS (
  SELECT CAST(row_number() OVER (ORDER BY cat) AS BIGINT) AS "ProductCategoryID", cat AS "ProductCategory",
         d AS "ProductCategoryDescription"
  FROM (SELECT cat, arg_min(descr, (line_id, pos)) AS d FROM category_items GROUP BY 1)),
products AS (
  SELECT CAST(row_number() OVER (ORDER BY p) AS BIGINT) AS "ProductID", p AS "ProductName", price AS "ProductUnitPrice",
         g."ProductCategoryID"
  FROM (SELECT product_name AS p, arg_min(unit_price, (line_id, pos)) AS price, arg_min(product_category, (line_id, pos)) AS cat
        FROM items GROUP BY 1) x JOIN categories g ON g."ProductCategory" = x.cat),
orders AS (
  SELECT CAST(row_number() OVER (ORDER BY i.line_id, i.pos) AS BIGINT) AS "OrderID", l."CustomerID", p."ProductID",
         i.order_date AS "OrderDate", i.quantity AS "QuantityOrdered"
  FROM items i JOIN valid v ON v.line_id = i.line_id
  JOIN customer_lookup l ON l."FullName" = v.name
  JOIN products p ON p."ProductName" = i.product_name)
SELECT "ProductCategory", max("ProductCategoryID") AS "ProductCategoryID" FROM categories GROUP BY 1
