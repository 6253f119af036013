"""Data-quality checks over the normalized tables: repeated lines, dangling keys, namesakes,
customers without orders, unpriced products and a one-row integrity summary.

Checks against the customer table first reduce the order lines to one row per customer id
(map-side combined), so a customer holding a large share of the lines never forms a hot join
key; product checks broadcast the fixed-size product table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.ordering import sorted_small

from basketry.functions.text import full_name
from basketry.operators.joins import broadcast_checked, bounded_broadcast
from basketry.sources.tables import SalesTables


def duplicate_order_lines(t: SalesTables) -> DataFrame:
    """(customer, product, date, quantity) combinations held by several order lines.

    Few lines are repeated, so lines are dealt out by combination before they are counted: counts made
    where the lines are read would hold nearly all of them in memory."""
    keys = ["customer_id", "product_id", "order_date", "quantity"]
    return (t.order_line.repartition(*keys).groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("order_id").alias("first_order_id"))
            .filter(F.col("copies") > 1))


def _missing_customer_ids(t: SalesTables) -> DataFrame:
    """Customer ids used by order lines but absent from the customer table (nulls included)."""
    used = t.order_line.select("customer_id").distinct()
    known = t.customer_dim.select("customer_id")
    return used.join(known, used["customer_id"].eqNullSafe(known["customer_id"]), "left_anti")


def orphan_order_lines(t: SalesTables) -> DataFrame:
    """Order lines whose customer or product is missing from its dimension table."""
    missing_customers = bounded_broadcast(
        _missing_customer_ids(t).select(F.col("customer_id").alias("_missing_id"),
                                        F.lit(True).alias("_no_customer")))
    known_products = broadcast_checked(
        t.product_dim.select("product_id").distinct().withColumn("_has_product", F.lit(True)),
        t.row_count("product_dim"))
    lines = t.order_line.select("order_id", "customer_id", "product_id")
    flagged = (lines.join(missing_customers,
                          lines["customer_id"].eqNullSafe(missing_customers["_missing_id"]), "left")
               .join(known_products, "product_id", "left"))
    no_customer = F.coalesce(F.col("_no_customer"), F.lit(False))
    no_product = F.col("_has_product").isNull()
    return (flagged.filter(no_customer | no_product)
            .select("order_id", "customer_id", "product_id",
                    F.when(no_customer & no_product, "both").when(no_customer, "customer")
                    .otherwise("product").alias("missing")))


def duplicate_customer_names(t: SalesTables) -> DataFrame:
    """Full names held by more than one customer, with the id that name lookups resolve to."""
    return (t.customer_dim.groupBy(full_name().alias("Name"))
            .agg(F.count(F.lit(1)).alias("customers"), F.max("customer_id").alias("winning_id"))
            .filter(F.col("customers") > 1))


def customers_without_orders(t: SalesTables) -> DataFrame:
    """Customers that appear on no order line."""
    ordering = t.order_line.select("customer_id").distinct()
    return (t.customer_dim.join(ordering, "customer_id", "left_anti")
            .select(F.col("customer_id").alias("CustomerID"), F.col("first_name").alias("FirstName"),
                    F.col("last_name").alias("LastName"), F.col("country_id").alias("CountryID")))


def unpriced_product_lines(t: SalesTables) -> DataFrame:
    """Products without a unit price, with the order lines and units left unvalued."""
    unpriced = bounded_broadcast(
        t.product_dim.filter(F.col("unit_price").isNull()).select("product_id", "product_name"))
    usage = (t.order_line.join(unpriced.select("product_id"), "product_id")
             .groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"),
                                        F.sum("quantity").cast("bigint").alias("units")))
    return (unpriced.join(usage, "product_id", "left")
            .select("product_id", "product_name",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units"))
            .transform(sorted_small, "product_id"))


def _surplus(df: DataFrame, key: str) -> DataFrame:
    """Rows beyond the first per non-null identifier value."""
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0))))


def _dangling(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose key is null or absent from the parent."""
    refs = child.groupBy(fk).agg(F.count(F.lit(1)).alias("n"))
    keys = parent.select(F.col(pk).alias(fk)).filter(F.col(fk).isNotNull()).distinct()
    return refs.join(keys, fk, "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)))


def table_integrity_summary(t: SalesTables) -> DataFrame:
    """One row: table sizes, dangling foreign keys and surplus duplicate identifiers."""
    ol, cu, pr = t.order_line, t.customer_dim, t.product_dim
    ca, co, re = t.category_dim, t.country_dim, t.region_dim
    dup = None
    for df, key in ((ol, "order_id"), (cu, "customer_id"), (pr, "product_id"),
                    (ca, "category_id"), (co, "country_id"), (re, "region_id")):
        term = _surplus(df, key).scalar()
        dup = term if dup is None else dup + term
    row = {
        "order_lines": ol.agg(F.count(F.lit(1))).scalar(),
        "customers": cu.agg(F.count(F.lit(1))).scalar(),
        "products": pr.agg(F.count(F.lit(1))).scalar(),
        "dangling_customer": _dangling(ol, "customer_id", cu, "customer_id").scalar(),
        "dangling_product": _dangling(ol, "product_id", pr, "product_id").scalar(),
        "dangling_country": _dangling(cu, "country_id", co, "country_id").scalar(),
        "dangling_category": _dangling(pr, "category_id", ca, "category_id").scalar(),
        "dangling_region": _dangling(co, "region_id", re, "region_id").scalar(),
        "duplicate_ids": dup,
    }
    one = t.region_dim.agg(F.count(F.lit(1)).alias("_one"))
    return one.select(*[v.cast("bigint").alias(k) for k, v in row.items()])
