"""Bringing the stored customers up to date from a new export, with all IDs kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.text import full_name
from basketry.operators.joins import broadcast_checked
from basketry.operators.ordering import global_positions
from basketry.operators.wrangle import resolve_foreign_key, split_customer_name
from basketry.session import data_set_key, work_path
from basketry.sources.sinks import read_written, write_table
from basketry.sources.tables import SalesTables

IDENTITY = ("first_name", "last_name", "country_id")


def described_customers(export: DataFrame, countries: DataFrame) -> DataFrame:
    """One row for each customer that export lines describe, with the address and city of the last line.

    Lines are about one customer if name and country are equal.  Lines without a name, or with a country
    that is not in ``countries`` (``country``, ``country_id``), describe nobody.
    """
    first, last = split_customer_name(F.col("name"))
    lines = resolve_foreign_key(export.where(F.col("name").isNotNull()), countries, "country").select(
        first.alias("first_name"), last.alias("last_name"), "country_id", "line_id",
        F.struct(F.coalesce("address", F.lit("")).alias("address"), F.coalesce("city", F.lit("")).alias("city")).alias("place"))
    return (lines.groupBy(*IDENTITY).agg(F.max("line_id").alias("line_id"), F.max_by("place", "line_id").alias("place"))
            .select(*IDENTITY, "line_id", "place.*"))


def sync_customers(customers: DataFrame, described: DataFrame, highest_id: int) -> DataFrame:
    """``customers`` with new addresses and new customers, and ``Change``: added, updated or unchanged.

    A described customer is the one in ``customers`` with the same names and country, or the one with the
    highest ID of several.  New customers are numbered after ``highest_id`` in order of full name and line.
    Applied to its own result, the same export changes nothing.
    """
    described = described.checkpoint()
    holders = customers.groupBy(*IDENTITY).agg(F.max("customer_id").alias("customer_id"))
    updates = described.join(holders, [*IDENTITY]).select(
        *IDENTITY, "customer_id", F.col("address").alias("_address"), F.col("city").alias("_city"))
    kept = customers.join(updates, [*IDENTITY, "customer_id"], "left")
    differs = ~(F.col("address").eqNullSafe(F.col("_address")) & F.col("city").eqNullSafe(F.col("_city")))
    found = F.col("_address").isNotNull()
    columns = ["customer_id", "first_name", "last_name", "address", "city", "country_id"]
    existing = (kept.withColumn("Change", F.when(found & differs, "updated").otherwise("unchanged"))
                .withColumn("address", F.when(found, F.col("_address")).otherwise(F.col("address")))
                .withColumn("city", F.when(found, F.col("_city")).otherwise(F.col("city"))))
    new = global_positions(described.join(holders, [*IDENTITY], "left_anti"),
                           [full_name("first_name", "last_name"), F.col("line_id")], "_place")
    added = (new.withColumn("customer_id", F.lit(highest_id) + F.col("_place")).withColumn("Change", F.lit("added")))
    return existing.select(*columns, "Change").unionByName(added.select(*columns, "Change"))


def sync_customers_from_export(t: SalesTables, out_path: str | None = None) -> DataFrame:
    """Update the customers from the export, store the table with each row's ``Change``, and return it.

    New IDs follow the highest one in use, also by orders of customers that are not known.
    """
    path = out_path or work_path(t.spark, "customers", data_set_key(t.folder))
    countries = broadcast_checked(t.country_dim.groupBy(F.col("country_name").alias("country")).agg(F.max("country_id").alias("country_id")),
                                  t.row_count("country_dim"))
    used = [table.agg(F.max("customer_id")).first()[0] or 0 for table in (t.customer_dim, t.order_line, t.order_feed)]
    write_table(sync_customers(t.customer_dim, described_customers(t.sales_export, countries), max(used)), path)
    return read_written(t.spark, path)
