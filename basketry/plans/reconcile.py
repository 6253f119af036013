"""Why reported sales differ from what the raw export files say, region by region."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.text import full_name
from basketry.operators.joins import bounded_broadcast
from basketry.operators.wrangle import unnest_linked_lists
from basketry.plans.export import ExportNormalizer, bad_price, bad_quantity, trimmed
from basketry.sources.export import FIELD_COUNT, RAW_FIELDS

MEASURES = ("FileSales", "Rejected", "Lost", "Repriced", "Moved", "Reported")


def _typed(field: str, bad: Callable[[str], str], kind: str) -> Column:
    """An item's trimmed text as a number; null where the rules of the export reject it."""
    return F.expr(f"CASE WHEN NOT ({bad(field)}) THEN try_cast({field} AS {kind}) END")


def reconcile_sales(export: DataFrame, out_dir: str) -> DataFrame:
    """Load ``export`` into the tables below ``out_dir`` and account for the sales of every region in it.

    ``FileSales`` is what the region's lines add up to as written.  Of that, ``Rejected`` is on lines that
    cannot be loaded and ``Lost`` on lines whose name leads to no customer.  ``Repriced`` is what the first
    price seen of each product adds to the rest.  ``Moved`` is what orders bring in that customers of this
    region get from lines of other regions, less what its own lines give away.  Together they make up
    ``Reported``, the region's sales in the loaded tables.  Lines with a wrong number of fields count nowhere.

    Items are added up per line where they are read; only one row per line is joined to customers.  Why a
    line was rejected is looked up in the stored quarantine.
    """
    spark, base = export.sparkSession, out_dir.rstrip("/")
    ExportNormalizer(export).write_all(base)
    stored = {name: spark.read.parquet(f"{base}/{name}") for name in ("Region", "Country", "Customer", "Product", "Quarantine")}

    lines = export.where(F.col(FIELD_COUNT) == len(RAW_FIELDS)) if FIELD_COUNT in export.columns else export
    price, quantity = _typed("unit_prices", bad_price, "DECIMAL(18,2)"), _typed("quantities", bad_quantity, "INT")
    items = unnest_linked_lists(lines, "product_names", ["unit_prices", "quantities"], keep=["line_id"]).withColumns(
        {field: F.expr(trimmed(field)) for field in ("unit_prices", "quantities")})
    prices = bounded_broadcast(stored["Product"].select(F.col("ProductName").alias("product_names"), "ProductUnitPrice"))
    sums = (items.select("line_id", "product_names", quantity.alias("quantity"), (price * quantity).alias("in_file"))
            .join(prices, "product_names", "left").groupBy("line_id")
            .agg(F.sum("in_file").alias("in_file"), F.sum(F.col("ProductUnitPrice") * F.col("quantity")).alias("in_table")))

    places = bounded_broadcast(stored["Country"].join(stored["Region"], "RegionID").select("CountryID", F.col("Region").alias("credited")))
    credited = (stored["Customer"].groupBy(full_name("FirstName", "LastName").alias("FullName"))
                .agg(F.max_by("CountryID", "CustomerID").alias("CountryID")).join(places, "CountryID"))
    known = (F.col("name") == F.col("FullName")) & F.col("reason").isNull()
    named = (lines.select("line_id", "name", F.coalesce("region", F.lit("")).alias("own"))
             .join(stored["Quarantine"].select("line_id", "reason").distinct(), "line_id", "left").join(credited, known, "left"))

    in_file, in_table = (F.coalesce(c, F.lit(0)).cast("decimal(38,2)") for c in ("in_file", "in_table"))
    loaded, rejected = F.col("credited").isNotNull(), F.col("reason").isNotNull()
    none = F.lit(0).cast("decimal(38,2)")

    def row(region: str, *values: Column) -> Column:
        return F.struct(F.col(region).alias("Region"), *[v.cast("decimal(38,2)").alias(m) for v, m in zip(values, MEASURES)])

    on_own = row("own", in_file, F.when(rejected, in_file).otherwise(none), F.when(~rejected & ~loaded, in_file).otherwise(none),
                 F.when(loaded, in_table - in_file).otherwise(none), F.when(loaded, -in_table).otherwise(none), none)
    on_credited = row("credited", none, none, none, none, in_table, in_table)
    return (named.join(sums, "line_id", "left").select(F.inline(F.array(on_own, on_credited)))
            .where(F.col("Region").isNotNull()).groupBy("Region")
            .agg(*[F.sum(m).cast("double").alias(m) for m in MEASURES]))
