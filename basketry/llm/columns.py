"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space and the five control characters from tab to carriage return.
SPACE_CLASS = " \\x09-\\x0D"

# Runs of white space that are not already one plain space; replacing only these gives the
# same text as replacing every run, without touching the many single spaces.
_UNEVEN_SPACE = f"[\\x09-\\x0D][{SPACE_CLASS}]*| [{SPACE_CLASS}]+"


def whole_text(text: str | Column) -> Column:
    """The text itself; null counts as the empty text."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def single_spaced(text: str | Column) -> Column:
    """The whole text with every run of white space replaced by one space."""
    return F.regexp_replace(whole_text(text), _UNEVEN_SPACE, " ")


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
