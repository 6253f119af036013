"""Every job as a function of (spark, folder): ``folder`` holds one ``<table>.parquet``
per table.  Each job reads the tables lazily and returns a DataFrame; jobs that store
results write below :func:`basketry.session.work_path`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.plans import adhoc, approx, baskets, customer_sync, customers, dashboard, demand, models, publish, quality, reports, trends
from basketry.plans.export import ExportNormalizer, load_raw_lines
from basketry.session import data_set_key, work_path
from basketry.sources.tables import load_tables, read_table
from basketry.streaming import feed


def customer_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.reports.customer_order_lines`."""
    return reports.customer_order_lines(load_tables(spark, folder))


def customer_lifetime_total(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.reports.customer_lifetime_total`."""
    return reports.customer_lifetime_total(load_tables(spark, folder))


def customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.reports.customer_totals`."""
    return reports.customer_totals(load_tables(spark, folder))


def region_totals(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.reports.region_totals`."""
    return reports.region_totals(load_tables(spark, folder))


def country_totals(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.reports.country_totals`."""
    return reports.country_totals(load_tables(spark, folder))


def country_rank_in_region(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.reports.country_rank_in_region`."""
    return reports.country_rank_in_region(load_tables(spark, folder))


def top_country_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.reports.top_country_per_region`."""
    return reports.top_country_per_region(load_tables(spark, folder))


def customer_quarter_totals(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.reports.customer_quarter_totals`."""
    return reports.customer_quarter_totals(load_tables(spark, folder))


def top_customers_per_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.reports.top_customers_per_quarter`."""
    return reports.top_customers_per_quarter(load_tables(spark, folder))


def month_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.reports.month_ranking`."""
    return reports.month_ranking(load_tables(spark, folder))


def longest_order_gap(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.reports.longest_order_gap`."""
    return reports.longest_order_gap(load_tables(spark, folder))


def headline_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.dashboard.headline_leaders`."""
    return dashboard.headline_leaders(load_tables(spark, folder))


def country_city_sales(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.dashboard.country_city_sales`."""
    return dashboard.country_city_sales(load_tables(spark, folder))


def city_sales_in_country(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.dashboard.city_sales_in_country`."""
    return dashboard.city_sales_in_country(load_tables(spark, folder))


def category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.dashboard.category_sales`."""
    return dashboard.category_sales(load_tables(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.dashboard.top_products_per_category`."""
    return dashboard.top_products_per_category(load_tables(spark, folder))


def category_rank_in_country(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.dashboard.category_rank_in_country`."""
    return dashboard.category_rank_in_country(load_tables(spark, folder))


def quarterly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.dashboard.quarterly_sales_trend`."""
    return dashboard.quarterly_sales_trend(load_tables(spark, folder))


def top_sellers_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.dashboard.top_sellers_by_quantity`."""
    return dashboard.top_sellers_by_quantity(load_tables(spark, folder))


def country_quarter_totals(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.trends.country_quarter_totals`."""
    return trends.country_quarter_totals(load_tables(spark, folder))


def region_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.trends.region_month_totals`."""
    return trends.region_month_totals(load_tables(spark, folder))


def country_year_growth(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.trends.country_year_growth`."""
    return trends.country_year_growth(load_tables(spark, folder))


def category_quarter_trend(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.trends.category_quarter_trend`."""
    return trends.category_quarter_trend(load_tables(spark, folder))


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.trends.monthly_active_customers`."""
    return trends.monthly_active_customers(load_tables(spark, folder))


def quarterly_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.trends.quarterly_new_customers`."""
    return trends.quarterly_new_customers(load_tables(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.trends.cohort_retention`."""
    return trends.cohort_retention(load_tables(spark, folder))


def rolling_year_country_sales(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.trends.rolling_year_country_sales`."""
    return trends.rolling_year_country_sales(load_tables(spark, folder))


def month_ranking_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.trends.month_ranking_by_year`."""
    return trends.month_ranking_by_year(load_tables(spark, folder))


def customer_year_totals(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.trends.customer_year_totals`."""
    return trends.customer_year_totals(load_tables(spark, folder))


def product_first_last_sale(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.trends.product_first_last_sale`."""
    return trends.product_first_last_sale(load_tables(spark, folder))


def customer_order_span(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.trends.customer_order_span`."""
    return trends.customer_order_span(load_tables(spark, folder))


def average_order_gap(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.trends.average_order_gap`."""
    return trends.average_order_gap(load_tables(spark, folder))


def dormant_customers(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.trends.dormant_customers`."""
    return trends.dormant_customers(load_tables(spark, folder))


def customer_rank_in_country(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.customers.customer_rank_in_country`."""
    return customers.customer_rank_in_country(load_tables(spark, folder))


def product_rank_in_region(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.customers.product_rank_in_region`."""
    return customers.product_rank_in_region(load_tables(spark, folder))


def country_share_of_region(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.customers.country_share_of_region`."""
    return customers.country_share_of_region(load_tables(spark, folder))


def basket_value_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.customers.basket_value_by_country`."""
    return customers.basket_value_by_country(load_tables(spark, folder))


def customer_sales_pareto(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.customers.customer_sales_pareto`."""
    return customers.customer_sales_pareto(load_tables(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.customers.rfm_scores`."""
    return customers.rfm_scores(load_tables(spark, folder))


def duplicate_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.quality.duplicate_order_lines`."""
    return quality.duplicate_order_lines(load_tables(spark, folder))


def orphan_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.quality.orphan_order_lines`."""
    return quality.orphan_order_lines(load_tables(spark, folder))


def duplicate_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.quality.duplicate_customer_names`."""
    return quality.duplicate_customer_names(load_tables(spark, folder))


def customers_without_orders(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.quality.customers_without_orders`."""
    return quality.customers_without_orders(load_tables(spark, folder))


def unpriced_product_lines(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.quality.unpriced_product_lines`."""
    return quality.unpriced_product_lines(load_tables(spark, folder))


def table_integrity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.quality.table_integrity_summary`."""
    return quality.table_integrity_summary(load_tables(spark, folder))


def approx_distinct_customers_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.approx.approx_distinct_customers_by_country_month`."""
    return approx.approx_distinct_customers_by_country_month(load_tables(spark, folder))


def approx_median_line_amount_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.approx.approx_median_line_amount_by_category`."""
    return approx.approx_median_line_amount_by_category(load_tables(spark, folder))


def approx_order_gap_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.approx.approx_order_gap_quantiles`."""
    return approx.approx_order_gap_quantiles(load_tables(spark, folder))


def approx_top_products_by_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.approx.approx_top_products_by_quantity`."""
    return approx.approx_top_products_by_quantity(load_tables(spark, folder))


def quarterly_sales_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.models.quarterly_sales_forecast`."""
    return models.quarterly_sales_forecast(load_tables(spark, folder))


def customer_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.models.customer_segments_kmeans`."""
    return models.customer_segments_kmeans(load_tables(spark, folder))


def churn_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.models.churn_risk_model`."""
    return models.churn_risk_model(load_tables(spark, folder))


def export_report_files(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.publish.export_report_files`."""
    return publish.export_report_files(load_tables(spark, folder))


def refresh_dashboard_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.publish.refresh_dashboard_extracts`."""
    return publish.refresh_dashboard_extracts(load_tables(spark, folder))


def sql_over_tables(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.adhoc.sql_over_tables`."""
    return adhoc.sql_over_tables(load_tables(spark, folder))


def stream_feed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.streaming.feed.stream_feed_dedup`."""
    return feed.stream_feed_dedup(load_tables(spark, folder))


def stream_feed_to_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.streaming.feed.stream_feed_to_order_lines`."""
    return feed.stream_feed_to_order_lines(load_tables(spark, folder))


def stream_region_totals(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.streaming.feed.stream_region_totals`."""
    return feed.stream_region_totals(load_tables(spark, folder))


def stream_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.streaming.feed.stream_hourly_sales`."""
    return feed.stream_hourly_sales(load_tables(spark, folder))


def stream_hourly_sales_final(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.streaming.feed.stream_hourly_sales_final`."""
    return feed.stream_hourly_sales_final(load_tables(spark, folder))


def stream_dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.streaming.feed.stream_dashboard_cube`."""
    return feed.stream_dashboard_cube(load_tables(spark, folder))


def stream_cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.streaming.feed.stream_cancellation_rate`."""
    return feed.stream_cancellation_rate(load_tables(spark, folder))


def stream_top_products_daily(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.streaming.feed.stream_top_products_daily`."""
    return feed.stream_top_products_daily(load_tables(spark, folder))


def approx_feed_hourly_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.streaming.feed.approx_feed_hourly_distinct_customers`."""
    return feed.approx_feed_hourly_distinct_customers(load_tables(spark, folder))


def stream_longest_gap(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.streaming.feed.stream_longest_gap`."""
    return feed.stream_longest_gap(load_tables(spark, folder))


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.models.customer_features`."""
    return models.customer_features(load_tables(spark, folder))


def churn_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.models.churn_training_set`."""
    return models.churn_training_set(load_tables(spark, folder))


def churn_model_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.models.churn_model_evaluation`."""
    return models.churn_model_evaluation(load_tables(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.baskets.products_bought_together`."""
    return baskets.products_bought_together(load_tables(spark, folder))


def recommend_products(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.baskets.recommend_products`."""
    return baskets.recommend_products(load_tables(spark, folder))


def forecast_product_demand(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.demand.forecast_product_demand`."""
    return demand.forecast_product_demand(load_tables(spark, folder))


def sales_flat_table(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.publish.sales_flat_table`."""
    return publish.sales_flat_table(load_tables(spark, folder))


def sync_customers_from_export(spark: SparkSession, folder: str) -> DataFrame:
    """See :func:`basketry.plans.customer_sync.sync_customers_from_export`."""
    return customer_sync.sync_customers_from_export(load_tables(spark, folder))


def _export(spark: SparkSession, folder: str) -> ExportNormalizer:
    return ExportNormalizer(load_tables(spark, folder).sales_export)


def validate_sales_export(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the raw export that cannot be loaded, with the first reason."""
    return _export(spark, folder).quarantine


def explode_export_lists(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per ordered item of each valid export line."""
    return _export(spark, folder).items


def export_region_table(spark: SparkSession, folder: str) -> DataFrame:
    """The Region table built from the export."""
    return _export(spark, folder).regions


def export_country_table(spark: SparkSession, folder: str) -> DataFrame:
    """The Country table built from the export."""
    return _export(spark, folder).countries


def export_customer_table(spark: SparkSession, folder: str) -> DataFrame:
    """The Customer table built from the export."""
    return _export(spark, folder).customers


def customer_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Full name to the CustomerID that receives its orders."""
    return _export(spark, folder).customer_lookup


def export_category_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ProductCategory table built from the export."""
    return _export(spark, folder).categories


def export_product_table(spark: SparkSession, folder: str) -> DataFrame:
    """The Product table built from the export."""
    return _export(spark, folder).products


def export_order_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The OrderDetail fact table built from the export."""
    return _export(spark, folder).order_detail


def region_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Region name to RegionID."""
    return _export(spark, folder).region_lookup


def country_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Country name to CountryID."""
    return _export(spark, folder).country_lookup


def category_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Category name to ProductCategoryID."""
    return _export(spark, folder).category_lookup


def product_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Product name to ProductID."""
    return _export(spark, folder).product_lookup


def export_region_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Spending per region straight from the export."""
    return _export(spark, folder).region_totals


def export_first_seen_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Products and countries whose export lines disagree, with the winning value."""
    return _export(spark, folder).first_seen_conflicts


def export_lost_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lines whose items are lost because their name matches no customer key."""
    return _export(spark, folder).lost_lines


def export_repeated_names(spark: SparkSession, folder: str) -> DataFrame:
    """Names on several export lines."""
    return _export(spark, folder).repeated_names


def export_quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """See :meth:`basketry.plans.export.ExportNormalizer.quarantine_summary`."""
    return _export(spark, folder).quarantine_summary


def normalize_sales_export(spark: SparkSession, folder: str) -> DataFrame:
    """Load the whole raw export into the six normalized tables and a quarantine table."""
    return _export(spark, folder).write_all(work_path(spark, "normalized", data_set_key(folder)))


def load_raw_export(spark: SparkSession, folder: str) -> DataFrame:
    """Load unsplit export lines into the six tables and account for every line of each file."""
    return load_raw_lines(read_table(spark, folder, "raw_export"), work_path(spark, "raw", data_set_key(folder)))


def publish_raw_export(spark: SparkSession, folder: str) -> DataFrame:
    """Load unsplit export lines and save the six tables and the fixed reports as comma-separated text."""
    return publish.publish_raw_export(read_table(spark, folder, "raw_export"), work_path(spark, "published", data_set_key(folder)))
