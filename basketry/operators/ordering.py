"""Exact global orderings without sending every row through one task.

A global ``row_number`` or running sum over an unpartitioned window runs in a single task.
Here the rows are range-partitioned on the sort key, sorted within each range, tagged with
their place in the range, and written to the shared checkpoint folder so that the sampled
range boundaries can never change between the jobs that read them.  The few per-range row
counts (one row per range) then give each range its offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import checkpoint_root

_PART = "_range_part"
_LOCAL = "_range_local"
_TAG = "_range_tag"
_LOCAL_MASK = (1 << 33) - 1


def _partition_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sorted_ranges(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort ``df`` by ``order``; add the range number and place within it.

    The result is checkpointed (reliably, in the cluster's checkpoint folder), which fixes the
    ranges for every later use and cuts the lineage.
    """
    checkpoint_root(df.sparkSession)
    n = partitions or _partition_count(df)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (ranged.withColumn(_TAG, F.monotonically_increasing_id())
              .withColumn(_PART, F.shiftright(F.col(_TAG), 33))
              .withColumn(_LOCAL, F.col(_TAG).bitwiseAND(F.lit(_LOCAL_MASK)))
              .drop(_TAG))
    return tagged.checkpoint(eager=True)


def _range_offsets(ranges: DataFrame, measure: Column | None = None) -> DataFrame:
    """Rows and measure totals of all earlier ranges; one row per range, so it is broadcast."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    if measure is not None:
        aggs.append(F.sum(measure).alias("_s"))
    per_range = ranges.groupBy(_PART).agg(*aggs)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.col(_PART), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_row_offset")]
    if measure is not None:
        cols.append(F.sum("_s").over(before).alias("_sum_offset"))
    return F.broadcast(per_range.select(*cols))


def global_positions(df: DataFrame, order: Sequence[Column], position_col: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add ``position`` = 1..N in ``order``; callers that need a repeatable position give a
    total order. Pass narrow rows: they are sorted and stored as they are.
    """
    ranges = sorted_ranges(df, order, partitions)
    offsets = _range_offsets(ranges)
    return (ranges.join(offsets, _PART)
            .withColumn(position_col, F.col("_row_offset") + F.col(_LOCAL) + F.lit(1))
            .drop(_PART, _LOCAL, "_row_offset"))


def global_running_sum(df: DataFrame, order: Sequence[Column], value: str,
                       position_col: str = "position", running_col: str = "running",
                       partitions: int | None = None) -> DataFrame:
    """Add 1-based positions and the running sum of ``value`` (nulls as 0) in ``order``."""
    ranges = sorted_ranges(df, order, partitions)
    offsets = _range_offsets(ranges, F.coalesce(F.col(value), F.lit(0)))
    within = Window.partitionBy(_PART).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, 0)
    return (ranges.join(offsets, _PART)
            .withColumn(position_col, F.col("_row_offset") + F.col(_LOCAL) + F.lit(1))
            .withColumn(running_col, F.coalesce(F.col("_sum_offset"), F.lit(0))
                        + F.sum(F.coalesce(F.col(value), F.lit(0))).over(within))
            .drop(_PART, _LOCAL, "_row_offset", "_sum_offset"))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def rank_within(df: DataFrame, groups: Sequence[str], value: str, rank_col: str = "Rank") -> DataFrame:
    """SQL ``RANK()`` by ``value`` descending (nulls last) within ``groups``, for groups of any
    size: rank = 1 + rows of the group with a strictly larger value.

    Rows are placed in one global order (groups, value desc); a row's rank is the position of
    the first row of its tie minus the position of the first row of its group, plus one.  Both
    firsts come from aggregations, so a group holding a third of all rows is spread over many
    tasks instead of being sorted in one.
    """
    order = [F.col(g).asc_nulls_last() for g in groups] + [F.col(value).desc_nulls_last()]
    placed = global_positions(df, order, "_pos")
    group_first = placed.groupBy(*groups).agg(F.min("_pos").alias("_group_first"))
    tie_first = placed.groupBy(*groups, value).agg(F.min("_pos").alias("_tie_first"))
    g = group_first.alias("_g")
    t = tie_first.alias("_t")
    p = placed.alias("_p")
    joined = (p.join(g, _null_safe_on(p, g, groups))
              .select("_p.*", "_g._group_first"))
    p2 = joined.alias("_p2")
    joined = (p2.join(t, _null_safe_on(p2, t, [*groups, value]))
              .select("_p2.*", "_t._tie_first"))
    return (joined.withColumn(rank_col, F.col("_tie_first") - F.col("_group_first") + F.lit(1))
            .drop("_pos", "_group_first", "_tie_first"))


def rank_desc(value: str, *groups: str) -> Column:
    """``RANK()`` by ``value`` descending, nulls last, for groups whose size is bounded by a
    fixed dimension (months, countries of a region, categories, products)."""
    window = Window.partitionBy(*groups) if groups else Window.partitionBy()
    return F.rank().over(window.orderBy(F.col(value).desc_nulls_last())).cast("bigint")


def sorted_small(df: DataFrame, *cols) -> DataFrame:
    """Order a result whose size is bounded by fixed dimensions (regions, countries, months,
    categories) inside one task, without the sampling job of a distributed sort.  The
    single-partition exchange keeps every upstream stage fully parallel; only the small
    result moves.  Use ``orderBy`` for results that grow with the data."""
    return df.repartition(1).sortWithinPartitions(*cols)
