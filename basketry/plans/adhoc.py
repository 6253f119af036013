"""Ad-hoc SQL over the sales tables, registered as temporary views by name."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from basketry.sources.tables import SalesTables

SALES_TABLES = ("order_line", "product_dim", "category_dim", "customer_dim", "country_dim",
                "region_dim")

# An example question for the views: units and sales per region and year.
REGION_YEAR_SQL = """
SELECT r.region_name AS Region,
       year(o.order_date) AS Year,
       sum(o.quantity) AS Units,
       CAST(round(sum(p.unit_price * o.quantity), 2) AS DOUBLE) AS Sales
FROM order_line o
JOIN product_dim p ON p.product_id = o.product_id
JOIN customer_dim c ON c.customer_id = o.customer_id
JOIN country_dim n ON n.country_id = c.country_id
JOIN region_dim r ON r.region_id = n.region_id
GROUP BY r.region_name, year(o.order_date)
ORDER BY Region, Year
"""


def register_views(t: SalesTables) -> None:
    """Register each normalized table as a temporary view under its table name."""
    for name in SALES_TABLES:
        t.table(name).createOrReplaceTempView(name)


def sql_over_tables(t: SalesTables, sql: str = REGION_YEAR_SQL, args: dict[str, Any] | None = None) -> DataFrame:
    """Run the caller's SQL (with optional named parameters) over the registered tables."""
    register_views(t)
    return t.spark.sql(sql, args=args) if args else t.spark.sql(sql)
