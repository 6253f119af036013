"""Sales over time: quarterly, monthly and yearly breakdowns, growth, rolling windows, cohorts
and customer activity.

Per-customer time series are first reduced to one row per (customer, day) or (customer,
period), so every window partition is bounded by the calendar rather than by how many lines
a customer has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.ordering import sorted_small

from basketry.functions.calendar import month_name, quarter_index, quarter_label, year_of
from basketry.functions.money import money, whole_units
from basketry.operators.ordering import rank_desc
from basketry.plans.lines import customer_places, priced_lines, sales_lines, summed
from basketry.sources.tables import SalesTables
from basketry.operators.joins import CUSTOMER_BROADCAST_ROWS, broadcast_checked


def _places(t: SalesTables, reach: str = "country", columns: tuple[str, ...] = ()) -> DataFrame:
    return broadcast_checked(customer_places(t, reach, columns), t.row_count("customer_dim"),
                             CUSTOMER_BROADCAST_ROWS)


def country_quarter_totals(t: SalesTables) -> DataFrame:
    """Sales per country per calendar quarter of each year."""
    rows = sales_lines(t, {"Year": year_of("order_date"), "Quarter": quarter_label("order_date")})
    return (summed(rows, [F.col("country_name").alias("Country"), "Year", "Quarter"])
            .select("Country", "Year", "Quarter", money("_sales", 2).alias("Sales"))
            .transform(sorted_small, "Country", "Year", "Quarter"))


def region_month_totals(t: SalesTables) -> DataFrame:
    """Sales, units and lines per region per calendar month of each year."""
    rows = sales_lines(t, {"Year": year_of("order_date"), "Month": F.month("order_date")})
    return (summed(rows, [F.col("region_name").alias("Region"), "Year", "Month"])
            .select("Region", "Year", F.col("Month").cast("int").alias("Month"),
                    money("_sales", 2).alias("Sales"), F.col("_units").cast("bigint").alias("Units"),
                    F.col("_lines").cast("bigint").alias("Lines"))
            .transform(sorted_small, "Region", "Year", "Month"))


def country_year_growth(t: SalesTables) -> DataFrame:
    """Year-over-year sales growth per country; growth is null without a previous year."""
    rows = sales_lines(t, {"Year": year_of("order_date")})
    yearly = summed(rows, [F.col("country_name").alias("Country"), "Year"])
    prev_year = Window.partitionBy("Country").orderBy("Year").rangeBetween(-1, -1)
    with_prev = yearly.withColumn("_prev", F.sum("_sales").over(prev_year))
    growth = F.when(F.col("_prev").isNull() | (F.col("_prev") == 0), F.lit(None)).otherwise(
        (F.col("_sales") - F.col("_prev")).cast("double") / F.col("_prev").cast("double"))
    return (with_prev.select("Country", "Year", money("_sales", 2).alias("Sales"),
                             money("_prev", 2).alias("PrevSales"), growth.alias("Growth"))
            .transform(sorted_small, "Country", "Year"))


def category_quarter_trend(t: SalesTables) -> DataFrame:
    """Sales and units per product category per calendar quarter; customers are not read."""
    lines = priced_lines(t, with_category=True)
    return (lines.groupBy(F.col("category_name").alias("ProductCategory"),
                          year_of("order_date").alias("Year"),
                          quarter_label("order_date").alias("Quarter"))
            .agg(money(F.sum("amount"), 2).alias("Sales"),
                 F.sum("quantity").cast("bigint").alias("Units"))
            .transform(sorted_small, "ProductCategory", "Year", "Quarter"))


def monthly_active_customers(t: SalesTables) -> DataFrame:
    """Distinct ordering customers and lines per country per month (exact)."""
    per_customer = t.order_line.groupBy(
        "customer_id", year_of("order_date").alias("Year"),
        F.month("order_date").cast("int").alias("Month")).agg(F.count(F.lit(1)).alias("n"))
    joined = per_customer.join(_places(t), "customer_id")
    return (joined.groupBy(F.col("country_name").alias("Country"), "Year", "Month")
            .agg(F.count(F.lit(1)).alias("ActiveCustomers"), F.sum("n").alias("Lines"))
            .transform(sorted_small, "Country", "Year", "Month"))


def quarterly_new_customers(t: SalesTables) -> DataFrame:
    """Customers placing their first order in each quarter, per country."""
    first = t.order_line.groupBy("customer_id").agg(F.min("order_date").alias("first"))
    joined = first.join(_places(t), "customer_id")
    return (joined.groupBy(F.col("country_name").alias("Country"), year_of("first").alias("Year"),
                           quarter_label("first").alias("Quarter"))
            .agg(F.count(F.lit(1)).alias("NewCustomers"))
            .transform(sorted_small, "Country", "Year", "Quarter"))


def cohort_retention(t: SalesTables) -> DataFrame:
    """Share of each first-quarter cohort that orders again 0, 1, 2... quarters later."""
    active = t.order_line.select("customer_id", quarter_index("order_date").alias("q")).distinct()
    by_customer = Window.partitionBy("customer_id")
    tagged = active.withColumn("cohort", F.min("q").over(by_customer))
    counts = (tagged.groupBy("cohort", (F.col("q") - F.col("cohort")).alias("since"))
              .agg(F.count(F.lit(1)).alias("Active")))
    size = F.max(F.when(F.col("since") == 0, F.col("Active"))).over(Window.partitionBy("cohort"))
    return (counts.withColumn("CohortSize", size)
            .select((F.floor(F.col("cohort") / 4)).cast("bigint").alias("CohortYear"),
                    (F.col("cohort") % 4 + 1).cast("int").alias("CohortQuarter"),
                    F.col("since").cast("int").alias("QuartersSince"),
                    F.col("CohortSize").cast("bigint").alias("CohortSize"),
                    F.col("Active").cast("bigint").alias("Active"),
                    (F.col("Active") / F.col("CohortSize")).cast("double").alias("Retention"))
            .transform(sorted_small, "CohortYear", "CohortQuarter", "QuartersSince"))


def rolling_year_country_sales(t: SalesTables) -> DataFrame:
    """Trailing four-quarter sales per country at each quarter with sales."""
    rows = sales_lines(t, {"q": quarter_index("order_date")})
    quarterly = summed(rows, [F.col("country_name").alias("Country"), "q"])
    trailing = Window.partitionBy("Country").orderBy("q").rangeBetween(-3, 0)
    return (quarterly.withColumn("_t4", F.sum("_sales").over(trailing))
            .select("Country", F.floor(F.col("q") / 4).cast("bigint").alias("Year"),
                    (F.col("q") % 4 + 1).cast("int").alias("Quarter"),
                    money("_sales", 2).alias("Sales"), money("_t4", 2).alias("Trailing4"))
            .transform(sorted_small, "Country", "Year", "Quarter"))


def month_ranking_by_year(t: SalesTables) -> DataFrame:
    """Months ranked within each calendar year; lines are rounded to whole units first."""
    months = (priced_lines(t).groupBy(year_of("order_date").alias("Year"),
                                      month_name("order_date").alias("Month"))
              .agg(F.sum(whole_units("amount")).cast("double").alias("Total")))
    return (months.withColumn("TotalRank", rank_desc("Total", "Year"))
            .transform(sorted_small, "Year", "TotalRank", "Month"))


def customer_year_totals(t: SalesTables) -> DataFrame:
    """Spending and units per customer per calendar year, with the customer's country."""
    rows = sales_lines(t, {"Year": year_of("order_date")})
    return (summed(rows, [F.col("customer_id").alias("CustomerID"), "Year",
                          F.col("country_name").alias("Country")])
            .select("CustomerID", "Year", "Country", money("_sales", 2).alias("Sales"),
                    F.col("_units").cast("bigint").alias("Units")))


def product_first_last_sale(t: SalesTables) -> DataFrame:
    """First and last sale date, lifetime units and distinct customers of every sold product."""
    pairs = (t.order_line.groupBy("product_id", "customer_id")
             .agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"),
                  F.sum("quantity").alias("units")))
    prods = broadcast_checked(t.product_dim.select("product_id", "product_name"),
                              t.row_count("product_dim"))
    return (pairs.groupBy("product_id")
            .agg(F.min("first").alias("FirstSale"), F.max("last").alias("LastSale"),
                 F.sum("units").cast("bigint").alias("Units"),
                 F.count(F.lit(1)).alias("Customers"))
            .join(prods, "product_id")
            .select(F.col("product_id").alias("ProductID"), F.col("product_name").alias("ProductName"),
                    "FirstSale", "LastSale", "Units", "Customers"))


def _customer_days(t: SalesTables) -> DataFrame:
    """One row per (customer, order day) with that day's lines and units."""
    return t.order_line.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"))


def customer_order_span(t: SalesTables) -> DataFrame:
    """Each customer's first and last order date, distinct order days, lines and units."""
    return (_customer_days(t).groupBy(F.col("customer_id").alias("CustomerID"))
            .agg(F.min("order_date").alias("FirstOrder"), F.max("order_date").alias("LastOrder"),
                 F.count(F.lit(1)).alias("OrderDays"), F.sum("lines").alias("Lines"),
                 F.sum("units").cast("bigint").alias("Units")))


def average_order_gap(t: SalesTables) -> DataFrame:
    """Mean, median and largest gap in days between consecutive distinct order days."""
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = (_customer_days(t).select("customer_id", "order_date")
            .withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
            .filter(F.col("gap").isNotNull()))
    return (gaps.groupBy(F.col("customer_id").alias("CustomerID"))
            .agg(F.count(F.lit(1)).alias("Gaps"), F.avg("gap").cast("double").alias("AvgGap"),
                 F.median("gap").cast("double").alias("MedianGap"),
                 F.max("gap").cast("bigint").alias("MaxGap")))


def dormant_customers(t: SalesTables, days: int = 180) -> DataFrame:
    """Known customers whose last order is more than ``days`` before the latest order."""
    latest = t.order_line.agg(F.max("order_date")).scalar()
    last = t.order_line.groupBy("customer_id").agg(F.max("order_date").alias("LastOrder"))
    names = t.customer_dim.select("customer_id", "first_name", "last_name", "country_id")
    ctry = broadcast_checked(t.country_dim.select("country_id", "country_name"),
                             t.row_count("country_dim"))
    return (last.withColumn("DaysSince", F.datediff(latest, F.col("LastOrder")).cast("bigint"))
            .filter(F.col("DaysSince") > days)
            .join(names, "customer_id").join(ctry, "country_id", "left")
            .select(F.col("customer_id").alias("CustomerID"), F.col("first_name").alias("FirstName"),
                    F.col("last_name").alias("LastName"), F.col("country_name").alias("Country"),
                    "LastOrder", "DaysSince"))
