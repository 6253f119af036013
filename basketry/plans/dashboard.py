"""Datasets behind the sales dashboard: headline leaders, the country/city map, category and
product breakdowns, the quarterly trend and unit-based leaders.

Dashboard lines are order lines inner-joined to product, category, customer, country and
region.  Sales is the exact sum of price x quantity rounded to cents; ranks are SQL ``RANK()``
by Sales descending with nulls last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.ordering import sorted_small

from basketry.functions.calendar import quarter_label, year_of
from basketry.functions.money import money
from basketry.operators.ordering import rank_desc
from basketry.plans.lines import lines_with_places, priced_lines, product_sums, summed
from basketry.sources.tables import SalesTables


def dashboard_lines(t: SalesTables, keys: dict[str, Column] | None = None,
                    place_columns: tuple[str, ...] = ()) -> DataFrame:
    """Partial sums of the dashboard lines with ``keys`` and place names, from stored sums if there are any."""
    if t.dashboard_rows is not None:
        return t.dashboard_rows
    return lines_with_places(t, priced_lines(t, with_category=True), keys or {}, "region",
                             place_columns)


def dashboard_products(t: SalesTables, place_columns: tuple[str, ...] = ()) -> DataFrame:
    """Sums of the dashboard lines by product and place, from stored sums if there are any."""
    return product_sums(t, True, place_columns) if t.dashboard_rows is None else t.dashboard_rows


def _default_country(t: SalesTables) -> Column:
    """Name of the country with country_id 1, as a scalar subquery."""
    return t.country_dim.filter(F.col("country_id") == 1).agg(F.max("country_name")).scalar()


def headline_leaders(t: SalesTables) -> DataFrame:
    """Top city, country, category and product by sales; ties give several rows.

    The lines are summed to (country, city, category, product) first; one grouping-sets pass
    over those sums gives all four breakdowns.  A city is a (country, city) pair."""
    rows = dashboard_products(t, ("city",))
    finest = summed(rows, ["country_name", "city", "category_name", "product_name"])
    sets = finest.groupingSets(
        [["country_name", "city"], ["country_name"], ["category_name"], ["product_name"]],
        "country_name", "city", "category_name", "product_name",
    ).agg(F.sum("_sales").alias("_sales"), F.grouping_id().alias("_gid"))
    # grouping_id bits follow the column order (country, city, category, product).
    dimension = (F.when(F.col("_gid") == 0b0011, "city").when(F.col("_gid") == 0b0111, "country")
                 .when(F.col("_gid") == 0b1101, "category").otherwise("product"))
    value = (F.when(F.col("_gid") == 0b0011, F.col("city"))
             .when(F.col("_gid") == 0b0111, F.col("country_name"))
             .when(F.col("_gid") == 0b1101, F.col("category_name"))
             .otherwise(F.col("product_name")))
    ranked = (sets.select(dimension.alias("Dimension"),
                          F.when(F.col("_gid") == 0b0011, F.col("country_name")).alias("Country"),
                          value.alias("Value"), money("_sales", 2).alias("Sales"))
              .withColumn("_rank", F.rank().over(
                  Window.partitionBy("Dimension").orderBy(F.col("Sales").desc_nulls_last()))))
    return ranked.filter(F.col("_rank") == 1).drop("_rank").transform(sorted_small, "Dimension", "Country", "Value")


def country_city_sales(t: SalesTables) -> DataFrame:
    """Country totals (Level 'country', City null) with their city breakdown (Level 'city'),
    from one rollup; the grand total is dropped."""
    cities = summed(dashboard_lines(t, {}, ("city",)), ["country_name", "city"])
    rolled = cities.rollup("country_name", "city").agg(F.sum("_sales").alias("_sales"),
                                                        F.grouping_id().alias("_gid"))
    return (rolled.filter(F.col("_gid") < 3)
            .select(F.col("country_name").alias("Country"),
                    F.when(F.col("_gid") == 0, F.col("city")).alias("City"),
                    F.when(F.col("_gid") == 0, "city").otherwise("country").alias("Level"),
                    money("_sales", 2).alias("Sales")))


def city_sales_in_country(t: SalesTables, country: str | None = None) -> DataFrame:
    """The cities of one country with their sales (default: the country with ID 1)."""
    chosen = F.lit(country) if country is not None else _default_country(t)
    rows = dashboard_lines(t, {}, ("city",)).filter(F.col("country_name") == chosen)
    return (summed(rows, [F.col("city").alias("City")])
            .select("City", money("_sales", 2).alias("Sales")))


def category_sales(t: SalesTables) -> DataFrame:
    """Sales per product category."""
    rows = dashboard_products(t)
    return (summed(rows, [F.col("category_name").alias("ProductCategory")])
            .select("ProductCategory", money("_sales", 2).alias("Sales"))
            .transform(sorted_small, F.col("Sales").desc_nulls_last(), "ProductCategory"))


def top_products_per_category(t: SalesTables, n: int = 5, country: str | None = None) -> DataFrame:
    """Best-selling products of each category, optionally within one country; ties at rank n
    are kept."""
    rows = dashboard_products(t)
    if country is not None:
        rows = rows.filter(F.col("country_name") == F.lit(country))
    sales = (summed(rows, [F.col("category_name").alias("ProductCategory"),
                           F.col("product_name").alias("ProductName")])
             .select("ProductCategory", "ProductName", money("_sales", 2).alias("Sales")))
    return (sales.withColumn("Rank", rank_desc("Sales", "ProductCategory"))
            .filter(F.col("Rank") <= n).transform(sorted_small, "ProductCategory", "Rank", "ProductName"))


def category_rank_in_country(t: SalesTables, country: str | None = None) -> DataFrame:
    """Product categories of each country (or one country) ranked by sales."""
    rows = dashboard_products(t)
    if country is not None:
        rows = rows.filter(F.col("country_name") == F.lit(country))
    sales = (summed(rows, [F.col("country_name").alias("Country"),
                           F.col("category_name").alias("ProductCategory")])
             .select("Country", "ProductCategory", money("_sales", 2).alias("Sales")))
    return (sales.withColumn("Rank", rank_desc("Sales", "Country"))
            .transform(sorted_small, "Country", "Rank", "ProductCategory"))


def quarterly_sales_trend(t: SalesTables, years: int = 3, country: str | None = None) -> DataFrame:
    """Quarterly sales of the latest ``years`` calendar years, optionally of one country.

    The latest year comes from the data (the latest dashboard line, before any country
    filter), never from today's date."""
    rows = dashboard_lines(t, {"Year": year_of("order_date"),
                               "Quarter": quarter_label("order_date")})
    # Rows per (country, year, quarter) are bounded by the calendar, so the latest year is
    # taken with one window over them rather than a second pass over the lines.
    per_country = summed(rows, ["country_name", "Year", "Quarter"]).withColumn(
        "_latest", F.max("Year").over(Window.partitionBy()))
    kept = per_country.filter((F.col("Year") <= F.col("_latest"))
                              & (F.col("Year") >= F.col("_latest") - F.lit(years - 1)))
    if country is not None:
        kept = kept.filter(F.col("country_name") == F.lit(country))
    return (kept.groupBy("Year", "Quarter").agg(F.sum("_sales").alias("_sales"))
            .select("Year", "Quarter", money("_sales", 2).alias("Sales"))
            .transform(sorted_small, "Year", "Quarter"))


_ITEMS = {"product": "product_name", "country": "country_name", "region": "region_name"}
_GROUPS = {"region": "region_name", "country": "country_name", "category": "category_name"}


def top_sellers_by_quantity(t: SalesTables, item: str = "product", within: str | None = "country",
                            n: int = 1) -> DataFrame:
    """Leading products, countries or regions by units sold, within each region, country or
    category (or overall when ``within`` is None); ties kept."""
    if item not in _ITEMS:
        raise ValueError(f"item must be one of {sorted(_ITEMS)}")
    if within not in (None, "none", *_GROUPS):
        raise ValueError(f"within must be None or one of {sorted(_GROUPS)}")
    within = None if within == "none" else within
    rows = dashboard_products(t)
    group = F.col(_GROUPS[within]) if within else F.lit(None).cast("string")
    qty = (summed(rows, [group.alias("GroupValue"), F.col(_ITEMS[item]).alias("Item")])
           .select("GroupValue", "Item", F.col("_units").cast("bigint").alias("Quantity")))
    w = Window.partitionBy("GroupValue").orderBy(F.col("Quantity").desc_nulls_last())
    return (qty.withColumn("Rank", F.rank().over(w).cast("bigint"))
            .filter(F.col("Rank") <= n).transform(sorted_small, "GroupValue", "Rank", "Item"))
