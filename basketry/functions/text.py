"""Text helpers for names and the packed ';' lists of the raw export."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """first || ' ' || last exactly as stored, untrimmed: a one-word name ends in a space."""
    return F.concat(F.coalesce(_col(first), F.lit("")), F.lit(" "), F.coalesce(_col(last), F.lit("")))


def trim_ws(c: str | Column) -> Column:
    """Strip leading and trailing white space, carriage returns and tabs included."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def split_list(c: str | Column) -> Column:
    """Split a packed list on ';' exactly; items are untrimmed and a null list has no items."""
    return F.coalesce(F.split(_col(c), ";", -1), F.array().cast("array<string>"))
