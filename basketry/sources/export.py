"""The raw customer export: tab-separated text, one line per customer, with the order history
packed into parallel ';' lists.  Read either as raw files or as an already-loaded table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.joins import bounded_broadcast

# The eleven fields of a raw line, by position; every field is text as read.
RAW_FIELDS = ("name", "address", "city", "country", "region", "product_names",
              "product_categories", "category_descriptions", "unit_prices", "quantities",
              "order_dates")
LIST_FIELDS = RAW_FIELDS[5:]

# Number of fields that a raw line has; lines with another number than RAW_FIELDS are malformed.
FIELD_COUNT = "n_fields"


def split_fields(lines: DataFrame) -> DataFrame:
    """Raw lines (column ``line``) split at tabs into the fields of the loaded export table.

    Quotes mean nothing and an empty field is null.  ``n_fields`` tells malformed lines, whose
    fields are all null.
    """
    parts = F.split("line", "\t")
    sound = F.size("_parts") == len(RAW_FIELDS)
    fields = [F.when(sound, F.nullif(F.get("_parts", F.lit(i)), F.lit(""))).alias(name) for i, name in enumerate(RAW_FIELDS)]
    return (lines.withColumn("_parts", parts)
            .select("line_id", "source_file", "line_no", *fields, F.size("_parts").alias(FIELD_COUNT)))


def number_lines(text: DataFrame) -> DataFrame:
    """Number lines in file order, from where each was read: ``source_file``, ``_block`` (start of
    the file's split) and ``_seq`` (increasing within the split).

    Only the number of lines in each split is summed up; the lines themselves stay where they
    are.  ``line_no`` counts all lines of a file; ``line_id`` runs over all files and skips their
    headers, which are left out.
    """
    blocks = (text.groupBy("source_file", "_block")
              .agg(F.count("_seq").alias("_n"), F.min("_seq").alias("_first"))
              .withColumn("_data", F.col("_n") - F.when(F.col("_block") == 0, 1).otherwise(0)))
    before = Window.orderBy("source_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
    in_file = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("source_file", "_block", "_first",
                           F.coalesce(F.sum("_data").over(before), F.lit(0)).alias("_before"),
                           F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_above"))
    place = F.col("_seq") - F.col("_first")
    return (text.join(bounded_broadcast(starts), ["source_file", "_block"])
            .select((F.col("_before") + place + F.when(F.col("_block") == 0, 0).otherwise(1)).alias("line_id"), "source_file",
                    (F.col("_above") + place + 1).alias("line_no"), "line").where("line_no > 1"))


def read_sales_tsv(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Scan raw export files into the columns of the loaded export table and ``n_fields``: headers
    skipped, fields addressed by position, lines numbered over all files by path."""
    text = (spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths))
            .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("source_file"),
                    F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_seq")))
    return split_fields(number_lines(text))
