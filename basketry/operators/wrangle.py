"""Generic wrangling operators for packed records: unnest parallel lists, split names, keep
first-seen attributes, number rows and resolve natural keys.  None of them knows sales
columns; callers name the columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.text import split_list
from basketry.operators.ordering import global_positions


def unnest_linked_lists(df: DataFrame, driving: str, siblings: Sequence[str],
                        keep: Sequence[str] = (), position_col: str = "position",
                        split: bool = True) -> DataFrame:
    """One row per item of the ``driving`` list, with the item at the same position of each
    sibling list (null where a sibling is shorter) and a 1-based ``position``.

    Items beyond the driving list's length are dropped.  The packed strings are split once
    and dropped before the explode, so only the items travel.
    """
    columns = [driving, *siblings]
    lists = df.select(*keep, *[(split_list(c) if split else F.coalesce(c, F.array())).alias(c) for c in columns])
    # Whole lists are zipped: looked up item by item, the siblings would be split again for every item.
    items = F.slice(F.arrays_zip(*columns), F.lit(1), F.size(driving))
    exploded = lists.select(*keep, F.posexplode(items).alias("_pos", "_item"))
    return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias(position_col),
                           *[F.col(f"_item.{c}").alias(c) for c in columns])


def split_customer_name(name: Column) -> tuple[Column, Column]:
    """First word, and everything after the first space ('' if none).  A second space stays in
    the last name, so 'Ann  Lee' gives last name ' Lee'."""
    parts = F.split(F.coalesce(name, F.lit("")), " ", 2)
    return F.get(parts, 0), F.coalesce(F.get(parts, 1), F.lit(""))


def _place(order: Sequence[str]) -> Column:
    """One exact number that sorts like the columns of ``order``."""
    place = F.col(order[0]).cast("decimal(19,0)")
    for column in order[1:]:
        place = place * F.lit(10**10).cast("decimal(11,0)") + F.col(column).cast("decimal(10,0)")
    return place


def dedupe_first_seen(df: DataFrame, keys: Sequence[str], attrs: Sequence[str],
                      order: Sequence[str]) -> DataFrame:
    """One row per key with the attributes of its earliest row by ``order`` (ties: any).

    ``order`` is one or two columns of whole numbers, the second of them below 10 billion.  Rows are
    first hashed down to each key's different attributes with a number for their earliest place, so
    only these few are sorted and not the rows."""
    variants = df.groupBy(*keys, *attrs).agg(F.min(_place(order)).alias("_place"))
    first = F.min_by(F.struct(*attrs), "_place").alias("_first")
    return variants.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{a}").alias(a) for a in attrs])


def assign_sorted_ids(df: DataFrame, order: Sequence[Column], id_col: str) -> DataFrame:
    """Gap-free IDs 1..N in ``order`` (give a total order for repeatable IDs)."""
    return global_positions(df, order, id_col)


def resolve_foreign_key(df: DataFrame, lookup: DataFrame, on: str | Column | Sequence[str]) -> DataFrame:
    """Replace a natural key by its ID through ``lookup``; rows without a match are dropped."""
    return df.join(lookup, on, "inner")
