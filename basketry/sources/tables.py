"""The normalized sales tables, read from Parquet with fixed schemas."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Column types of the stored tables, in stored column order.
SCHEMAS: dict[str, T.StructType] = {
    "region_dim": T.StructType([
        T.StructField("region_id", T.LongType()),
        T.StructField("region_name", T.StringType()),
    ]),
    "country_dim": T.StructType([
        T.StructField("country_id", T.LongType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("region_id", T.LongType()),
    ]),
    "category_dim": T.StructType([
        T.StructField("category_id", T.LongType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("description", T.StringType()),
    ]),
    "product_dim": T.StructType([
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("unit_price", T.DecimalType(18, 2)),
        T.StructField("category_id", T.LongType()),
    ]),
    "customer_dim": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("country_id", T.LongType()),
    ]),
    "order_line": T.StructType([
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
    ]),
    "order_feed": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("order_ts", T.TimestampType()),
        T.StructField("received_ts", T.TimestampType()),
    ]),
    "raw_export": T.StructType([
        T.StructField("line_id", T.LongType()), T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType())]),
    "sales_export": T.StructType(
        [T.StructField("line_id", T.LongType()),
         T.StructField("source_file", T.StringType()),
         T.StructField("line_no", T.LongType())]
        + [T.StructField(name, T.StringType()) for name in (
            "name", "address", "city", "country", "region", "product_names",
            "product_categories", "category_descriptions", "unit_prices", "quantities",
            "order_dates")]),
}

# Dimension tables whose size does not grow with the order volume.  They are broadcast to
# the fact scan once a row count has confirmed they are small.
FIXED_DIMENSIONS = ("region_dim", "country_dim", "category_dim", "product_dim")
# Tables whose row counts decide broadcasts; they are counted together, in one job.
SIZE_CHECKED = (*FIXED_DIMENSIONS, "customer_dim")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one stored table with its fixed schema (no inference, pruning and pushdown intact)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


# Row counts of size-checked tables, remembered per Spark application and table path: a
# data set's dimension tables do not change while an application reads them.  Call
# :func:`forget_row_counts` after replacing a table in place.
_ROW_COUNTS: dict[tuple[str, str], int] = {}


def forget_row_counts() -> None:
    _ROW_COUNTS.clear()


@dataclass
class SalesTables:
    """The six normalized tables of one data set, plus the raw export and the order feed.

    ``dashboard_rows`` may hold sums that the dashboard datasets read in place of the order lines."""

    spark: SparkSession
    folder: str
    _frames: dict[str, DataFrame] = field(default_factory=dict)
    dashboard_rows: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def row_count(self, name: str) -> int:
        """Row count of a table, computed once; used to decide whether it may be broadcast.

        The dimension tables are counted together in a single job on first use."""
        app = self.spark.sparkContext.applicationId
        if (app, self.path(name)) not in _ROW_COUNTS:
            names = SIZE_CHECKED if name in SIZE_CHECKED else (name,)
            parts = [self.table(n).agg(F.count(F.lit(1)).alias("n")).select(F.lit(n).alias("t"), "n")
                     for n in names if (app, self.path(n)) not in _ROW_COUNTS]
            for row in reduce(DataFrame.unionByName, parts).collect():
                _ROW_COUNTS[(app, self.path(row["t"]))] = row["n"]
        return _ROW_COUNTS[(app, self.path(name))]

    @property
    def order_line(self) -> DataFrame:
        return self.table("order_line")

    @property
    def product_dim(self) -> DataFrame:
        return self.table("product_dim")

    @property
    def category_dim(self) -> DataFrame:
        return self.table("category_dim")

    @property
    def customer_dim(self) -> DataFrame:
        return self.table("customer_dim")

    @property
    def country_dim(self) -> DataFrame:
        return self.table("country_dim")

    @property
    def region_dim(self) -> DataFrame:
        return self.table("region_dim")

    @property
    def order_feed(self) -> DataFrame:
        return self.table("order_feed")

    @property
    def sales_export(self) -> DataFrame:
        return self.table("sales_export")


def load_tables(spark: SparkSession, folder: str) -> SalesTables:
    """Point at a folder holding ``<table>.parquet`` for each table; nothing is read yet."""
    return SalesTables(spark, folder)
