WITH a AS (SELECT DISTINCT customer_id, 4 * year(order_date) + quarter(order_date) - 1 AS q FROM order_line),
c AS (SELECT customer_id, min(q) AS cohort FROM a GROUP BY 1),
sz AS (SELECT cohort, count(*) AS n FROM c GROUP BY 1),
act AS (SELECT c.cohort, a.q - c.cohort AS since, count(*) AS active FROM a JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT CAST(act.cohort // 4 AS BIGINT) AS "CohortYear", CAST(act.cohort % 4 + 1 AS INTEGER) AS "CohortQuarter",
       CAST(since AS INTEGER) AS "QuartersSince", CAST(sz.n AS BIGINT) AS "CohortSize", CAST(active AS BIGINT) AS "Active",
       CAST(active AS DOUBLE) / sz.n AS "Retention"
FROM act JOIN sz USING (cohort)
