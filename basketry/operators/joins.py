"""Join helpers: broadcast only tables whose row count has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row counts up to which a side may be broadcast.  Fixed dimensions are tiny; customer-sized
# tables grow with the data and are broadcast only while they stay modest.
DIMENSION_BROADCAST_ROWS = 2_000_000
CUSTOMER_BROADCAST_ROWS = 500_000


def broadcast_checked(df: DataFrame, row_count: int, limit: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``row_count`` is within ``limit``; otherwise leave the join to a
    shuffle (with adaptive skew splitting)."""
    return F.broadcast(df) if row_count <= limit else df


def bounded_broadcast(df: DataFrame, limit: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Count ``df`` (a small derived table) and broadcast it only if the count is within
    ``limit``."""
    return broadcast_checked(df, df.count(), limit)
