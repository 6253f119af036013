"""Incremental ingestion of raw export files dropped into a watched folder.

A file stream (with its own checkpoint, so each file is taken exactly once) loads the lines of newly
arrived files and adds them to the normalized tables, as one ``batch_id=<n>`` folder per table
and micro-batch.  Files taken in earlier are not read again: names keep their IDs and first-seen
values, and new IDs follow the highest in use.  A batch that failed halfway is written again as a
whole, and what it left behind is not looked at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans.export import ExportNormalizer
from basketry.session import checkpoint_root
from basketry.sources.export import number_lines, split_fields

TABLES = {
    "Region": "RegionID bigint, Region string",
    "Country": "CountryID bigint, Country string, RegionID bigint",
    "Customer": "CustomerID bigint, FirstName string, LastName string, Address string, City string, CountryID bigint",
    "ProductCategory": "ProductCategoryID bigint, ProductCategory string, ProductCategoryDescription string",
    "Product": "ProductID bigint, ProductName string, ProductUnitPrice decimal(18,2), ProductCategoryID bigint",
    "OrderDetail": "OrderID bigint, CustomerID bigint, ProductID bigint, OrderDate date, QuantityOrdered int",
    "Quarantine": "line_id bigint, source_file string, line_no bigint, reason string",
}

# Table and name column of each dimension; every line is a customer of its own.
_DIMENSIONS = {"regions": ("Region", "Region"), "countries": ("Country", "Country"), "customers": ("Customer", None),
               "categories": ("ProductCategory", "ProductCategory"), "products": ("Product", "ProductName")}


class ExportAddition(ExportNormalizer):
    """An export on top of stored tables: only rows that these lack are numbered.

    Orders belong to the last customer of that name in the same export.
    """

    def __init__(self, export: DataFrame, stored: dict[str, DataFrame]):
        super().__init__(export)
        self.stored = stored

    def _numbered(self, name: str, df: DataFrame, order: list, id_col: str) -> DataFrame:
        table, key = _DIMENSIONS[name]
        rows, highest = self.stored[table].agg(F.count(id_col), F.coalesce(F.max(id_col), F.lit(0))).first()
        new = df.join(self.stored[table].select(key), key, "left_anti") if key else df
        numbered = super()._numbered(name, new, order, id_col)
        self._sizes[name] += rows
        return numbered.withColumn(id_col, F.col(id_col) + highest)

    def _known(self, name: str, rows: DataFrame) -> DataFrame:
        return rows.unionByName(self.stored[_DIMENSIONS[name][0]])

    @property
    def order_detail(self) -> DataFrame:
        highest = self.stored["OrderDetail"].agg(F.coalesce(F.max("OrderID"), F.lit(0))).first()[0]
        return super().order_detail.withColumn("OrderID", F.col("OrderID") + highest)


def ingested_table(spark: SparkSession, out_dir: str, name: str, before_batch: int | None = None) -> DataFrame:
    """A table of ``TABLES`` below ``out_dir``, as a whole or as it was before a batch."""
    rows = spark.read.schema(f"{TABLES[name]}, batch_id bigint").parquet(f"{out_dir.rstrip('/')}/tables/{name}")
    return (rows if before_batch is None else rows.where(F.col("batch_id") < before_batch)).drop("batch_id")


def ingest_export_folder(spark: SparkSession, watch_dir: str, out_dir: str) -> DataFrame:
    """Add every export file that arrived in ``watch_dir`` since the last run to the normalized tables
    below ``out_dir``; returns one row per table with its row count.

    ``line_id`` in the quarantine counts the lines of one batch.
    """
    base = out_dir.rstrip("/")
    checkpoint_root(spark)
    for name, columns in TABLES.items():
        spark.createDataFrame([], columns).write.mode("ignore").parquet(f"{base}/tables/{name}/batch_id=-1")

    def add(batch: DataFrame, batch_id: int) -> None:
        lines = batch.withColumn("_seq", F.monotonically_increasing_id()).checkpoint()
        stored = {name: ingested_table(batch.sparkSession, base, name, batch_id) for name in TABLES}
        ExportAddition(split_fields(number_lines(lines)), stored).write_all(f"{base}/tables", f"batch_id={batch_id}")

    arrived = (spark.readStream.option("lineSep", "\n").text(watch_dir)
               .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("source_file"),
                       F.col("_metadata.file_block_start").alias("_block")))
    query = (arrived.writeStream.foreachBatch(add).option("checkpointLocation", f"{base}/_checkpoints/raw")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    counts = [(name, ingested_table(spark, base, name).count()) for name in TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
