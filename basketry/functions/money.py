"""Money arithmetic: exact integer cents until the very end, then DOUBLE for output.

Prices are DECIMAL(18,2), so a price is an exact whole number of cents.  Each product's price
is turned into cents once (on the small product table); a line's amount is then cents x
quantity in 64-bit integers, which sum exactly and fast inside generated code, and which fail
loudly on overflow in ANSI mode rather than wrapping.  Rounding is half away from zero on the
exact decimal value of the cents, and only the rounded value is cast to DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_cents(price: str | Column = "unit_price") -> Column:
    """A DECIMAL(18,2) price as whole cents (BIGINT); null stays null."""
    return (_col(price) * F.lit(100)).cast("bigint")


def line_cents(cents: str | Column = "price_cents", quantity: str | Column = "quantity") -> Column:
    """Exact value of an order line in cents; null when the price is null."""
    return _col(cents) * _col(quantity).cast("bigint")


def cents_to_decimal(cents: str | Column) -> Column:
    """Exact decimal value of an amount held in cents."""
    return _col(cents).cast("decimal(38,0)") / F.lit(100)


def money(cents: str | Column, places: int = 2) -> Column:
    """Round an exact amount (in cents) half away from zero to ``places`` and cast to DOUBLE."""
    return F.round(cents_to_decimal(cents), places).cast("double")


def whole_units(cents: str | Column) -> Column:
    """An amount in cents rounded half away from zero to whole currency units (exact)."""
    return F.round(cents_to_decimal(cents), 0)


def cents_to_double(cents: str | Column) -> Column:
    """The DOUBLE nearest to an amount held in cents."""
    return _col(cents).cast("double") / F.lit(100.0)
