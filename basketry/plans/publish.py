"""Jobs that store results: published report files, dashboard extracts and the flat sales table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.money import cents_to_double
from basketry.functions.text import full_name
from basketry.operators.joins import CUSTOMER_BROADCAST_ROWS, broadcast_checked
from basketry.plans import dashboard, reports
from basketry.plans.cube import dashboard_rows, sales_cube
from basketry.plans.export import load_raw_lines
from basketry.plans.lines import customer_places, priced_lines
from basketry.session import data_set_key, work_path
from basketry.sources.sinks import export_csv, read_csv_result, read_written, row_count, write_table
from basketry.sources.tables import SCHEMAS, SalesTables, forget_row_counts

# The fixed reports, in publication order, each with its default parameters.
REPORTS = {
    "customer_order_lines": reports.customer_order_lines,
    "customer_lifetime_total": reports.customer_lifetime_total,
    "customer_totals": reports.customer_totals,
    "region_totals": reports.region_totals,
    "country_totals": reports.country_totals,
    "country_rank_in_region": reports.country_rank_in_region,
    "top_country_per_region": reports.top_country_per_region,
    "customer_quarter_totals": reports.customer_quarter_totals,
    "top_customers_per_quarter": reports.top_customers_per_quarter,
    "month_ranking": reports.month_ranking,
    "longest_order_gap": reports.longest_order_gap,
}

# The dashboard datasets, each with its default parameters.
DASHBOARD = {
    "headline_leaders": dashboard.headline_leaders,
    "country_city_sales": dashboard.country_city_sales,
    "city_sales_in_country": dashboard.city_sales_in_country,
    "category_sales": dashboard.category_sales,
    "top_products_per_category": dashboard.top_products_per_category,
    "category_rank_in_country": dashboard.category_rank_in_country,
    "quarterly_sales_trend": dashboard.quarterly_sales_trend,
    "top_sellers_by_quantity": dashboard.top_sellers_by_quantity,
}


def export_report_files(t: SalesTables, out_dir: str | None = None) -> DataFrame:
    """Save each fixed report as comma-separated text with a header in its own folder,
    replacing earlier output; returns one row per report with its data-row count."""
    base = (out_dir or work_path(t.spark, "reports", data_set_key(t.folder))).rstrip("/")
    counts = []
    for name, build in REPORTS.items():
        report = build(t)
        path = f"{base}/{name}"
        export_csv(report, path)
        counts.append((name, read_csv_result(t.spark, path, report.schema).count()))
    return t.spark.createDataFrame(counts, "report string, row_count bigint")


def refresh_dashboard_extracts(t: SalesTables, out_dir: str | None = None) -> DataFrame:
    """Recompute every dashboard dataset with default parameters and store each as a
    Parquet table, replacing the previous extract; returns each dataset's row count.

    The order lines are read once, into a stored table of sums that all datasets come from."""
    base = (out_dir or work_path(t.spark, "dashboard", data_set_key(t.folder))).rstrip("/")
    write_table(sales_cube(t, t.order_line.withColumn("change", F.lit(1))), f"{base}/sales_cube")
    t = replace(t, dashboard_rows=dashboard_rows(read_written(t.spark, f"{base}/sales_cube")))
    counts = []
    for name, build in DASHBOARD.items():
        path = f"{base}/{name}"
        write_table(build(t), path)
        counts.append((name, row_count(t.spark, path)))
    return t.spark.createDataFrame(counts, "dataset string, row_count bigint")


def stored_extract(t: SalesTables, name: str, out_dir: str | None = None) -> DataFrame:
    base = (out_dir or work_path(t.spark, "dashboard", data_set_key(t.folder))).rstrip("/")
    return t.spark.read.parquet(f"{base}/{name}")


# Loaded tables, by the name under which reports read them.  Their columns are in the same order.
LOADED_TABLES = {"region_dim": "Region", "country_dim": "Country", "customer_dim": "Customer",
                 "category_dim": "ProductCategory", "product_dim": "Product", "order_line": "OrderDetail"}


def loaded_tables(spark: SparkSession, folder: str) -> SalesTables:
    """The six tables that an export was loaded into, for every job that works on sales tables."""
    frames = {name: spark.read.parquet(f"{folder}/{stored}").toDF(*SCHEMAS[name].fieldNames())
              for name, stored in LOADED_TABLES.items()}
    forget_row_counts()
    return SalesTables(spark, folder, frames)


def publish_raw_export(lines: DataFrame, out_dir: str) -> DataFrame:
    """Load unsplit export lines and save the six tables and all fixed reports as comma-separated text.

    The tables are loaded as by :func:`basketry.plans.export.load_raw_lines`, with what cannot be loaded
    in a quarantine table, and the reports are computed on them.  Each result has its own folder below
    ``out_dir``/published, which a rerun replaces.  Returns one row per folder with its number of data rows.
    """
    spark, base = lines.sparkSession, out_dir.rstrip("/")
    load_raw_lines(lines, f"{base}/tables")
    counts = []
    for name in LOADED_TABLES.values():
        table = spark.read.parquet(f"{base}/tables/{name}")
        export_csv(table, f"{base}/published/{name}")
        counts.append((name, read_csv_result(spark, f"{base}/published/{name}", table.schema).count()))
    reported = export_report_files(loaded_tables(spark, f"{base}/tables"), f"{base}/published")
    return spark.createDataFrame(counts, "dataset string, row_count bigint").union(reported)


def sales_flat_table(t: SalesTables, out_path: str | None = None) -> DataFrame:
    """Store every order line with its customer, place, product and value in one wide table, and return it.

    Lines with an unknown customer, product or place are left out.  A product without a price gives lines
    without a Total.  Few customers are broadcast; many are joined by key, where Spark splits a customer
    with very many lines between tasks.
    """
    path = out_path or work_path(t.spark, "flat_sales", data_set_key(t.folder))
    places = broadcast_checked(customer_places(t, "region", ["first_name", "last_name", "city"]),
                               t.row_count("customer_dim"), CUSTOMER_BROADCAST_ROWS)
    lines = priced_lines(t, with_category=True).join(places, "customer_id")
    write_table(lines.select(
        F.col("order_id").alias("OrderID"), F.col("order_date").alias("OrderDate"), F.col("customer_id").alias("CustomerID"),
        full_name("first_name", "last_name").alias("Name"), F.col("city").alias("City"), F.col("country_name").alias("Country"),
        F.col("region_name").alias("Region"), F.col("category_name").alias("ProductCategory"),
        F.col("product_name").alias("ProductName"), F.col("unit_price").cast("double").alias("ProductUnitPrice"),
        F.col("quantity").alias("QuantityOrdered"), cents_to_double("amount").alias("Total")), path)
    return read_written(t.spark, path)
