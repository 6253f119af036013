"""Calendar helpers for DATE and UTC TIMESTAMP columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quarter_label(d: str | Column) -> Column:
    """'Q1'..'Q4' from the month of a date (January-March is Q1)."""
    return F.concat(F.lit("Q"), F.quarter(_col(d)).cast("string"))


def month_name(d: str | Column) -> Column:
    """Full English month name ('January'...'December')."""
    return F.date_format(_col(d), "MMMM")


def quarter_index(d: str | Column) -> Column:
    """4 x year + quarter - 1: consecutive quarters get consecutive integers."""
    d = _col(d)
    return F.year(d) * 4 + F.quarter(d) - 1


def year_of(d: str | Column) -> Column:
    return F.year(_col(d)).cast("bigint")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: str | Column) -> Column:
    """Start of the UTC clock hour holding an instant."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))
