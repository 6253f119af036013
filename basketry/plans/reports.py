"""The eleven fixed sales reports over the normalized tables.

Totals are exact decimal sums, rounded half away from zero and only then cast to DOUBLE.  The
place of the rounding differs by report on purpose: per line for the order-line listing, on
the sum for most totals, and per line *before* summing for the month ranking.  Ranks are SQL
``RANK()``: ties share a rank and leave a gap, so top-k reports can return more than k rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.ordering import sorted_small

from basketry.functions.calendar import month_name, quarter_label, year_of
from basketry.functions.money import money, whole_units
from basketry.functions.text import full_name
from basketry.operators.ordering import rank_desc
from basketry.plans.lines import customer_places, priced_lines, sales_lines, summed
from basketry.sources.tables import SalesTables

DEFAULT_CUSTOMER = "Tovarel Brimquist"


def customer_id_for_name(t: SalesTables, name: str) -> int | None:
    """The customer that receives a full name's orders: the highest customer_id holding it.

    Resolving the name first turns it into one ID, which then reaches the order-line scan as
    a pushed-down filter (order lines are stored grouped by customer, so Parquet row-group
    statistics skip most of the file)."""
    row = (t.customer_dim.filter(full_name() == F.lit(name))
           .agg(F.max("customer_id").alias("id")).first())
    return None if row is None else row["id"]


def _lines_of_customer(t: SalesTables, name: str) -> DataFrame:
    cid = customer_id_for_name(t, name)
    lines = priced_lines(t)
    if cid is None:
        return lines.filter(F.lit(False))
    return lines.filter(F.col("customer_id") == F.lit(cid))


def customer_order_lines(t: SalesTables, name: str = DEFAULT_CUSTOMER) -> DataFrame:
    """Every order line of one named customer with product, date, price, quantity and total
    (each line rounded to cents).  An unknown name gives no rows."""
    return _lines_of_customer(t, name).select(
        F.lit(name).alias("Name"),
        F.col("product_name").alias("ProductName"),
        F.col("order_date").alias("OrderDate"),
        F.col("unit_price").cast("double").alias("ProductUnitPrice"),
        F.col("quantity").alias("QuantityOrdered"),
        money("amount", 2).alias("Total"))


def customer_lifetime_total(t: SalesTables, name: str = DEFAULT_CUSTOMER) -> DataFrame:
    """Total spending of one named customer; always one row, (null, null) when the name is
    unknown or the customer has no priced lines."""
    return _lines_of_customer(t, name).agg(
        F.max(F.lit(name)).alias("Name"),
        money(F.sum("amount"), 2).alias("Total"))


def customer_totals(t: SalesTables) -> DataFrame:
    """Lifetime spending per full name: namesakes are pooled into one row."""
    rows = sales_lines(t, {}, reach="customer", place_columns=("first_name", "last_name"))
    return (summed(rows, [full_name().alias("Name")])
            .select("Name", money("_sales", 2).alias("Total")))


def region_totals(t: SalesTables) -> DataFrame:
    """Total spending per region, through customer and country."""
    return (summed(sales_lines(t, {}), [F.col("region_name").alias("Region")])
            .select("Region", money("_sales", 2).alias("Total"))
            .transform(sorted_small, F.col("Total").desc_nulls_last(), "Region"))


def country_totals(t: SalesTables) -> DataFrame:
    """Total spending per country in whole currency units."""
    return (summed(sales_lines(t, {}, reach="country"), [F.col("country_name").alias("Country")])
            .select("Country", money("_sales", 0).alias("CountryTotal"))
            .transform(sorted_small, F.col("CountryTotal").desc_nulls_last(), "Country"))


def country_rank_in_region(t: SalesTables) -> DataFrame:
    """Countries of each region ranked by their whole-unit total (ties share a rank)."""
    totals = (summed(sales_lines(t, {}), [F.col("region_name").alias("Region"),
                                          F.col("country_name").alias("Country")])
              .select("Region", "Country", money("_sales", 0).alias("CountryTotal")))
    return (totals.withColumn("CountryRegionalRank", rank_desc("CountryTotal", "Region"))
            .transform(sorted_small, "Region", "CountryRegionalRank", "Country"))


def top_country_per_region(t: SalesTables) -> DataFrame:
    """The leading country of each region; tied countries are all kept."""
    return (country_rank_in_region(t).filter(F.col("CountryRegionalRank") == 1)
            .transform(sorted_small, "Region", "Country"))


def _quarter_totals(t: SalesTables) -> DataFrame:
    lines = priced_lines(t)
    return (lines.groupBy(quarter_label("order_date").alias("Quarter"),
                          year_of("order_date").alias("Year"),
                          F.col("customer_id").alias("CustomerID"))
            .agg(money(F.sum("amount"), 0).alias("Total")))


def customer_quarter_totals(t: SalesTables) -> DataFrame:
    """Spending per customer per calendar quarter of each year; customers are not looked up,
    so lines of unknown customers still count.  Empty periods are absent."""
    return _quarter_totals(t)


def top_customers_per_quarter(t: SalesTables, n: int = 5) -> DataFrame:
    """The biggest spenders of each quarter of each year, ranks 1..n with ties kept.

    The rank filter becomes a per-partition top-k before the shuffle, so however many
    customers a quarter has, only a handful of rows per quarter leave each task."""
    w = Window.partitionBy("Quarter", "Year").orderBy(F.col("Total").desc_nulls_last())
    return (_quarter_totals(t).withColumn("CustomerRank", F.rank().over(w).cast("bigint"))
            .filter(F.col("CustomerRank") <= n)
            .transform(sorted_small, "Year", "Quarter", "CustomerRank", "CustomerID"))


def month_ranking(t: SalesTables) -> DataFrame:
    """Calendar months pooled over all years, ranked by spending; each line is rounded to
    whole units before it is summed."""
    months = (priced_lines(t).groupBy(month_name("order_date").alias("Month"))
              .agg(F.sum(whole_units("amount")).cast("double").alias("Total")))
    return (months.withColumn("TotalRank", rank_desc("Total"))
            .transform(sorted_small, "TotalRank", "Month"))


def longest_gaps(t: SalesTables) -> DataFrame:
    """Per customer with two or more order lines: the longest gap between consecutive lines.

    Lines on one day are 0 days apart, so the longest gap is found among consecutive distinct
    order days, and is 0 when all lines share one day.  Lines are first reduced to one row per
    (customer, day), which bounds every customer's window by the calendar, not by its volume.
    Ties keep the earliest pair.  Columns: customer_id, OrderDate, PreviousOrderDate,
    MaxDaysWithoutOrder, Lines.
    """
    days = t.order_line.groupBy("customer_id", "order_date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("customer_id").orderBy("order_date")
    gaps = (days.withColumn("prev", F.lag("order_date").over(w))
            .withColumn("gap", F.datediff("order_date", "prev")))
    per_customer = gaps.groupBy("customer_id").agg(
        F.sum("n").alias("Lines"),
        F.min("order_date").alias("first_day"),
        F.max_by(F.struct(F.col("order_date").alias("d"), F.col("prev").alias("p"),
                          F.col("gap").alias("g")),
                 F.struct(F.col("gap"), -F.unix_date("order_date"))).alias("best"))
    single_day = F.col("best.g").isNull()
    return (per_customer.filter(F.col("Lines") >= 2)
            .select("customer_id", "Lines",
                    F.when(single_day, F.col("first_day")).otherwise(F.col("best.d")).alias("OrderDate"),
                    F.when(single_day, F.col("first_day")).otherwise(F.col("best.p")).alias("PreviousOrderDate"),
                    F.when(single_day, F.lit(0)).otherwise(F.col("best.g")).cast("double")
                    .alias("MaxDaysWithoutOrder")))


def longest_order_gap(t: SalesTables) -> DataFrame:
    """Each customer's longest wait in days between consecutive order lines, with both dates;
    customers with a single line are absent."""
    places = customer_places(t, "country", ("first_name", "last_name"))
    return (longest_gaps(t).join(places, "customer_id")
            .select(F.col("customer_id").alias("CustomerID"),
                    F.col("first_name").alias("FirstName"), F.col("last_name").alias("LastName"),
                    F.col("country_name").alias("Country"), "OrderDate", "PreviousOrderDate",
                    "MaxDaysWithoutOrder"))
