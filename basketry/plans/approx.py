"""Approximate summaries for very large data: sketch-based distinct counts and quantiles.

These use Spark's mergeable sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna
summaries for percentiles), which aggregate partially on each task and merge in fixed memory,
so a group holding a third of all rows costs no more memory than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.ordering import sorted_small

from basketry.functions.calendar import year_of
from basketry.functions.money import cents_to_double
from basketry.operators.joins import CUSTOMER_BROADCAST_ROWS, broadcast_checked
from basketry.plans.lines import customer_places, priced_lines, products
from basketry.plans.reports import longest_gaps
from basketry.sources.tables import SalesTables

# Relative standard deviation asked of HyperLogLog++; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01
# Accuracy parameter of percentile_approx: rank error at most 1/accuracy of the group size.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_customers_by_country_month(t: SalesTables) -> DataFrame:
    """Estimated distinct ordering customers per country and month."""
    places = broadcast_checked(customer_places(t, "country"), t.row_count("customer_dim"),
                               CUSTOMER_BROADCAST_ROWS)
    keys = t.order_line.select("customer_id", year_of("order_date").alias("Year"),
                               F.month("order_date").cast("int").alias("Month")).distinct()
    return (keys.join(places, "customer_id")
            .groupBy(F.col("country_name").alias("Country"), "Year", "Month")
            .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("bigint")
                 .alias("ActiveCustomers"))
            .transform(sorted_small, "Country", "Year", "Month"))


def approx_median_line_amount_by_category(t: SalesTables) -> DataFrame:
    """Approximate median and 90th percentile of order-line value per product category."""
    lines = priced_lines(t, with_category=True).withColumn("v", cents_to_double("amount"))
    return (lines.filter(F.col("v").isNotNull())
            .groupBy(F.col("category_name").alias("ProductCategory"))
            .agg(F.count(F.lit(1)).alias("Lines"),
                 F.percentile_approx("v", [0.5, 0.9], PERCENTILE_ACCURACY).alias("_p"))
            .select("ProductCategory", "Lines", F.col("_p")[0].alias("P50"), F.col("_p")[1].alias("P90"))
            .transform(sorted_small, "ProductCategory"))


def approx_order_gap_quantiles(t: SalesTables) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of customers' longest order gaps per
    country."""
    places = broadcast_checked(customer_places(t, "country"), t.row_count("customer_dim"),
                               CUSTOMER_BROADCAST_ROWS)
    gaps = longest_gaps(t).join(places, "customer_id")
    return (gaps.groupBy(F.col("country_name").alias("Country"))
            .agg(F.count(F.lit(1)).alias("Customers"),
                 F.percentile_approx("MaxDaysWithoutOrder", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
                 .alias("_p"))
            .select("Country", "Customers", F.col("_p")[0].cast("double").alias("P50"),
                    F.col("_p")[1].cast("double").alias("P90"), F.col("_p")[2].cast("double").alias("P99"))
            .transform(sorted_small, "Country"))


def approx_top_products_by_quantity(t: SalesTables, share: float = 0.01) -> DataFrame:
    """Heavy-hitter products carrying at least ``share`` of all units sold.

    Units per product are summed with map-side combining (one partial row per product and
    task), which is both cheaper than a frequency sketch here and exact; the threshold is a
    scalar subquery over the same per-product totals."""
    per_product = (t.order_line.join(products(t).select("product_id", "product_name"), "product_id")
                   .groupBy("product_id", "product_name")
                   .agg(F.sum("quantity").cast("bigint").alias("Units")))
    total = per_product.agg(F.sum("Units")).scalar()
    return (per_product.filter(F.col("Units") >= total * F.lit(share))
            .select(F.col("product_id").alias("ProductID"), F.col("product_name").alias("ProductName"),
                    "Units")
            .transform(sorted_small, F.col("Units").desc(), "ProductID"))
