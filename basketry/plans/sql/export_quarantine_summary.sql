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
  FROM sized)
SELECT source_file, reason, count(*) AS lines, CAST(sum(n) AS BIGINT) AS items,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM checked WHERE reason IS NOT NULL
GROUP BY source_file, reason
ORDER BY source_file, reason
