"""Weekly demand of every product, forecast for the coming quarter."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.operators.joins import broadcast_checked
from basketry.session import checkpoint_root
from basketry.sources.tables import SalesTables

# Weeks of a quarter and of a year.
QUARTER = 13
YEAR = 52

# Numbers of past weeks from which a product's level can be taken.
WINDOWS = (13, 26, 52, 104)


def week_shares(totals: dict[int, int], last: int, window: int) -> dict[int, float]:
    """For each week of the quarter after week ``last``: expected units for each unit sold in the
    ``window`` weeks up to ``last``.

    The season is that of all products: what the same week brought a year earlier, smoothed over five
    weeks, against the same window a year earlier.  Without a full window then, all weeks are alike.
    """
    ahead = range(last + 1, last + QUARTER + 1)
    start = last - window - YEAR + 1
    year_ago = sum(totals.get(w, 0) for w in range(start, last - YEAR + 1))
    if year_ago <= 0 or start < min(totals):
        return {week: 1 / window for week in ahead}
    return {week: sum(totals.get(week - YEAR + i, 0) for i in range(-2, 3)) / 5 / year_ago for week in ahead}


def _forecasts(weekly: DataFrame, totals: dict[int, int], last: int, windows: tuple[int, ...]) -> DataFrame:
    """``product_id``, ``window``, ``week`` and ``forecast`` for the quarter after ``last``, from earlier weeks alone."""
    shares = weekly.sparkSession.createDataFrame(
        [(k, week, share) for k in windows for week, share in week_shares(totals, last, k).items()], "window int, week int, share double")
    levels = weekly.groupBy("product_id").agg(F.array(*[
        F.struct(F.lit(k).alias("window"), F.coalesce(F.sum(F.when(F.col("week").between(last - k + 1, last), F.col("units"))), F.lit(0)).alias("sold"))
        for k in windows]).alias("levels"))
    return (levels.select("product_id", F.inline("levels")).join(F.broadcast(shares), "window")
            .select("product_id", "window", "week", F.greatest(F.col("sold") * F.col("share"), F.lit(0.0)).alias("forecast")))


def _best_window(weekly: DataFrame, totals: dict[int, int], last: int) -> int:
    """The window that would have forecast the quarter up to ``last`` best."""
    tried = _forecasts(weekly, totals, last - QUARTER, WINDOWS).join(weekly, ["product_id", "week"], "left")
    error = F.sum(F.pow(F.col("forecast") - F.coalesce("units", F.lit(0)), F.lit(2)))
    return tried.groupBy("window").agg(error.alias("error")).orderBy("error", "window").first()["window"]


def forecast_product_demand(t: SalesTables) -> DataFrame:
    """Expected units of every product in each of the next 13 weeks, and in the latest 13 as a test.

    Weeks end on the weekday of the latest sale.  The forecasts for the latest 13 weeks are made from earlier
    weeks alone, so they show beside ``Units`` how good such forecasts are.  A product's level is taken from
    as many past weeks as would have forecast the quarter before best, and moves with the season of all
    products.  Order lines are read once, down to one row per product and week.
    """
    checkpoint_root(t.spark)
    known = broadcast_checked(t.product_dim.select("product_id").distinct(), t.row_count("product_dim"))
    days = (t.order_line.groupBy("product_id", "order_date").agg(F.sum("quantity").alias("units"))
            .join(known, "product_id", "left_semi").checkpoint())
    latest = days.agg(F.max("order_date")).first()[0]
    week = F.floor((F.datediff("order_date", F.lit(latest).cast("date")) + 6) / 7).cast("int")
    weekly = days.groupBy("product_id", week.alias("week")).agg(F.sum("units").alias("units")).checkpoint()
    # One row per calendar week.
    totals = {r["week"]: r["units"] for r in weekly.groupBy("week").agg(F.sum("units").alias("units")).collect()} or {0: 0}
    quarters = [_forecasts(weekly, totals, last, (_best_window(weekly, totals, last),)) for last in (-QUARTER, 0)] if latest else [
        _forecasts(weekly, totals, 0, (QUARTER,))]
    units = F.when(F.col("week") <= 0, F.coalesce("units", F.lit(0)))
    start = F.date_add(F.lit(latest).cast("date"), F.col("week") * 7 - 6)
    return reduce(DataFrame.union, quarters).join(weekly, ["product_id", "week"], "left").select(
        F.col("product_id").alias("ProductID"), start.alias("WeekStart"), units.cast("bigint").alias("Units"),
        F.col("forecast").alias("Forecast"))
