"""Customer and product rankings, shares, baskets, Pareto curve and RFM scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.ordering import sorted_small

from basketry.functions.money import cents_to_decimal, money
from basketry.operators.ordering import global_positions, global_running_sum, rank_within
from basketry.plans.lines import priced_lines, product_sums, sales_lines, summed
from basketry.sources.tables import SalesTables


def customer_rank_in_country(t: SalesTables) -> DataFrame:
    """Customers ranked within their country by lifetime spending; namesakes are separate.

    A country may hold a large share of all customers, so the rank is computed from one
    distributed global order instead of a per-country sort in one task."""
    totals = (summed(sales_lines(t, {}, reach="region"),
                     [F.col("customer_id").alias("CustomerID"), F.col("country_name").alias("Country")])
              .select("CustomerID", "Country", money("_sales", 2).alias("Total")))
    return rank_within(totals, ["Country"], "Total", "CountryRank").select(
        "CustomerID", "Country", "Total", "CountryRank")


def product_rank_in_region(t: SalesTables, n: int = 10) -> DataFrame:
    """The top ``n`` products of each region by sales, ties kept."""
    rows = product_sums(t)
    sales = (summed(rows, [F.col("region_name").alias("Region"), F.col("product_name").alias("ProductName")])
             .select("Region", "ProductName", money("_sales", 2).alias("Sales")))
    w = Window.partitionBy("Region").orderBy(F.col("Sales").desc_nulls_last())
    return (sales.withColumn("Rank", F.rank().over(w).cast("bigint")).filter(F.col("Rank") <= n)
            .transform(sorted_small, "Region", "Rank", "ProductName"))


def country_share_of_region(t: SalesTables) -> DataFrame:
    """Each country's share of its region's sales; shares of a region add to 1."""
    per_country = summed(sales_lines(t, {}), [F.col("region_name").alias("Region"),
                                              F.col("country_name").alias("Country")])
    region_total = F.sum("_sales").over(Window.partitionBy("Region"))
    share = F.when(region_total.isNull() | (region_total == 0), F.lit(None)).otherwise(
        F.col("_sales").cast("double") / region_total.cast("double"))
    return (per_country.select("Region", "Country", money("_sales", 2).alias("Sales"),
                               share.alias("Share"))
            .transform(sorted_small, "Region", "Country"))


def basket_value_by_country(t: SalesTables) -> DataFrame:
    """Average and largest basket value per country; a basket is one customer's lines on one
    day."""
    rows = sales_lines(t, {"order_date": F.col("order_date")}, reach="region")
    baskets = summed(rows, ["customer_id", "order_date", "country_name"]).withColumn(
        "_value", F.coalesce(F.col("_sales"), F.lit(0)))
    return (baskets.groupBy(F.col("country_name").alias("Country"))
            .agg(F.count(F.lit(1)).alias("Baskets"),
                 F.avg(cents_to_decimal("_value")).cast("double").alias("AvgBasket"),
                 money(F.max("_value"), 2).alias("MaxBasket"),
                 F.avg("_lines").cast("double").alias("AvgLines"))
            .transform(sorted_small, "Country"))


def customer_sales_pareto(t: SalesTables) -> DataFrame:
    """Customers from the biggest spender down with the cumulative share of all sales."""
    totals = (summed(sales_lines(t, {}), [F.col("customer_id").alias("CustomerID")])
              .select("CustomerID", F.coalesce(F.col("_sales"), F.lit(0)).alias("_total")))
    grand = totals.agg(F.sum("_total")).scalar()
    ordered = global_running_sum(totals, [F.col("_total").desc(), F.col("CustomerID").asc()],
                                 "_total", "Position", "_running")
    share = F.when(grand == 0, F.lit(None)).otherwise(
        F.col("_running").cast("double") / grand.cast("double"))
    return ordered.select("CustomerID", "Position", money("_total", 2).alias("Total"),
                          share.alias("CumShare"))


def rfm_scores(t: SalesTables) -> DataFrame:
    """Recency, frequency and monetary quintile scores 1-5 (higher is better) per customer.

    Each score comes from a customer's exact position in one total order, computed with a
    distributed global ordering."""
    lines = priced_lines(t)
    days = lines.groupBy("customer_id", "order_date").agg(F.sum("amount").alias("amount"))
    latest = days.agg(F.max("order_date")).scalar()
    per_customer = days.groupBy(F.col("customer_id").alias("CustomerID")).agg(
        F.datediff(latest, F.max("order_date")).cast("bigint").alias("Recency"),
        F.count(F.lit(1)).alias("Frequency"),
        F.coalesce(F.sum("amount"), F.lit(0)).alias("_monetary"))
    n = per_customer.agg(F.count(F.lit(1))).scalar()
    placed = global_positions(per_customer, [F.col("Recency").desc(), F.col("CustomerID")], "_pr")
    placed = global_positions(placed, [F.col("Frequency"), F.col("CustomerID")], "_pf")
    placed = global_positions(placed, [F.col("_monetary"), F.col("CustomerID")], "_pm")

    def score(p: str):
        return (F.floor(F.lit(5) * (F.col(p) - 1) / n) + 1).cast("int")

    return placed.select("CustomerID", "Recency", "Frequency", money("_monetary", 2).alias("Monetary"),
                         score("_pr").alias("RScore"), score("_pf").alias("FScore"),
                         score("_pm").alias("MScore"))
