"""Writing tables and published result files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path`` (typed columns; a rerun never appends)."""
    df.write.mode("overwrite").parquet(path)


def read_written(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def row_count(spark: SparkSession, path: str) -> int:
    """Rows of a written Parquet table (answered from file footers)."""
    return spark.read.parquet(path).count()


# Options for comma-separated result files: a header of column names, fields holding commas,
# quotes or line breaks quoted with doubled quotes, and no white space trimmed.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
}


def export_csv(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with ``df`` as comma-separated text with a header."""
    writer = df.write.mode("overwrite")
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_csv_result(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read back a result folder written by :func:`export_csv`."""
    reader = spark.read.option("multiLine", "true")
    for key, value in CSV_OPTIONS.items():
        if key != "emptyValue":
            reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
