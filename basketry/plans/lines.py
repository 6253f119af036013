"""Building blocks shared by the reports: priced order lines and customer geography.

Order lines are the fact table; products, categories, countries and regions are fixed-size
dimensions broadcast to the fact scan after a row-count check.  Customers grow with the data, so
the fact is first aggregated per customer (and per report key) with map-side combining: the join
to customers takes one row per customer and key instead of every line, and a customer holding a
large share of all lines costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.money import line_cents, price_cents
from basketry.operators.joins import CUSTOMER_BROADCAST_ROWS, broadcast_checked
from basketry.sources.tables import SalesTables

# Rows that one task sums up where sums leave nearly as many rows as there were.
ROWS_PER_TASK = 500_000


def products(t: SalesTables) -> DataFrame:
    """Products with their price, broadcast after the size check."""
    prod = t.product_dim.select("product_id", "product_name", "unit_price",
                                price_cents("unit_price").alias("price_cents"), "category_id")
    return broadcast_checked(prod, t.row_count("product_dim"))


def categories(t: SalesTables) -> DataFrame:
    return broadcast_checked(t.category_dim.select("category_id", "category_name"),
                             t.row_count("category_dim"))


def priced_lines(t: SalesTables, with_category: bool = False) -> DataFrame:
    """Order lines joined (inner) to their product (and its category when ``with_category``),
    with ``amount`` = exact price x quantity in cents.  Each dimension is broadcast on its own, so
    the broadcasts are built in parallel and the fact is scanned once."""
    lines = t.order_line.join(products(t), "product_id")
    if with_category:
        lines = lines.join(categories(t), "category_id")
    return lines.withColumn("amount", line_cents("price_cents", "quantity"))


def countries(t: SalesTables) -> DataFrame:
    return broadcast_checked(t.country_dim.select("country_id", "country_name", "region_id"),
                             t.row_count("country_dim"))


def regions(t: SalesTables) -> DataFrame:
    return broadcast_checked(t.region_dim.select("region_id", "region_name"),
                             t.row_count("region_dim"))


def with_geography(df: DataFrame, t: SalesTables, reach: str) -> DataFrame:
    """Inner-join rows carrying ``country_id`` to their country ('country') and region
    ('region'); 'customer' adds nothing."""
    if reach == "customer":
        return df
    df = df.join(countries(t), "country_id")
    if reach == "region":
        df = df.join(regions(t), "region_id")
    return df


def customer_places(t: SalesTables, reach: str = "region",
                    columns: Sequence[str] = ()) -> DataFrame:
    """Customers, inner-joined to their country (``reach`` 'country') and region ('region');
    'customer' reads customers alone."""
    wanted = ["customer_id", "country_id", *[c for c in columns if c in (
        "first_name", "last_name", "address", "city")]]
    return with_geography(t.customer_dim.select(*wanted), t, reach)


def lines_with_places(t: SalesTables, lines: DataFrame, keys: Mapping[str, Column],
                      reach: str = "region", place_columns: Sequence[str] = ()) -> DataFrame:
    """Attach customer geography to order lines, keeping only the report ``keys``.

    Returns rows with ``customer_id``, the keys, the customer's place columns (country and
    region names and ids, plus ``place_columns``) and additive measures ``_sales`` (exact
    amount in cents), ``_units`` and ``_lines`` that the caller sums.  Lines are summed per customer
    and keys before the join, so a customer with very many lines is one row for each key there.
    """
    cust_cols = ["customer_id", "country_id", *[c for c in place_columns if c in (
        "first_name", "last_name", "address", "city")]]
    cust = t.customer_dim.select(*cust_cols)
    slim = lines.select("customer_id", *[c.alias(n) for n, c in keys.items()],
                        F.col("amount"), F.col("quantity"))
    per_customer = slim.groupBy("customer_id", *keys.keys()).agg(
        F.sum("amount").alias("_sales"),
        F.sum("quantity").cast("bigint").alias("_units"),
        F.count(F.lit(1)).alias("_lines"))
    rows = per_customer.join(broadcast_checked(cust, t.row_count("customer_dim"), CUSTOMER_BROADCAST_ROWS), "customer_id")
    return with_geography(rows, t, reach)


def task_parts(rows: DataFrame) -> int:
    """Number of parts of about ``ROWS_PER_TASK`` rows, for sums that leave nearly as many rows as there were.

    Dealt out by their keys into these, a task holds the sums of one part and not of all rows it reads."""
    return 1 + rows.count() // ROWS_PER_TASK


def place_sums(t: SalesTables, lines: DataFrame, keys: Mapping[str, Column], sums: Mapping[str, Column],
               place_columns: Sequence[str] = (), many: bool = False) -> DataFrame:
    """Sums of order lines for each ``country_id``, its customers' ``place_columns`` and the ``keys``.

    Customers that may be broadcast are looked up where the lines are read, so a task holds one row for
    each place and key, however many lines it reads.  If places and keys have ``many`` combinations, lines
    are dealt out by them first.  With more customers, lines are dealt out and summed per customer before
    they meet the customers.  Keys should be numbers: names are better attached to the sums.
    """
    size = t.row_count("customer_dim")
    customers = broadcast_checked(t.customer_dim.select("customer_id", "country_id", *place_columns), size, CUSTOMER_BROADCAST_ROWS)
    few = size <= CUSTOMER_BROADCAST_ROWS
    parts = task_parts(lines) if many or not few else 0
    totals = [c.alias(n) for n, c in sums.items()]
    lines = lines.withColumns(dict(keys))
    if not few:
        lines = lines.repartition(parts, "customer_id", *keys).groupBy("customer_id", *keys).agg(*totals)
        totals = [F.sum(n).alias(n) for n in sums]
    places = ["country_id", *place_columns, *keys]
    placed = lines.join(customers, "customer_id")
    return (placed.repartition(parts, *places) if many else placed).groupBy(*places).agg(*totals)


def product_sums(t: SalesTables, with_category: bool = False, place_columns: Sequence[str] = ()) -> DataFrame:
    """The measures of :func:`lines_with_places` for each product and place, with their names.

    A product has one price, so its sales are that price times its units."""
    units = place_sums(t, t.order_line, {"product_id": F.col("product_id")},
                       {"_units": F.sum("quantity").cast("bigint"), "_lines": F.count(F.lit(1))}, place_columns)
    named = with_geography(units, t, "region").join(products(t), "product_id")
    if with_category:
        named = named.join(categories(t), "category_id")
    return named.withColumn("_sales", line_cents("price_cents", "_units"))


def sales_lines(t: SalesTables, keys: Mapping[str, Column], with_category: bool = False,
                reach: str = "region", place_columns: Sequence[str] = ()) -> DataFrame:
    """Order lines inner-joined to product (and category), customer, country and region."""
    return lines_with_places(t, priced_lines(t, with_category), keys, reach, place_columns)


def summed(df: DataFrame, by: Sequence[str | Column]) -> DataFrame:
    """Sum the additive measures of :func:`lines_with_places` by ``by``."""
    return df.groupBy(*by).agg(F.sum("_sales").alias("_sales"), F.sum("_units").alias("_units"),
                               F.sum("_lines").alias("_lines"))
