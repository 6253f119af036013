"""Accounts of raw sales by region, and weekly demand forecasts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry import load_tables
from basketry.plans.demand import forecast_product_demand, week_shares
from basketry.plans.reconcile import reconcile_sales
from basketry.sources.tables import SCHEMAS, SalesTables


def test_every_difference_is_explained(spark, tmp_path):
    # Made-up export lines: name, country, region, products, prices, quantities, dates.
    day = "20150102"
    lines = [("Ann Lee", "L", "North", "tea;jam", "2.00;3.50", "1;2", f"{day};{day}"),     # 9.00, moves to the last Ann Lee
             ("Ann Lee", "M", "South", "tea", "2.50", "4", day),                            # 10.00, sold at 2.00
             ("Bo", "L", "North", "jam", "3.50", "2", day),                                 # 7.00, lost: one-word name
             ("Cy Ray", "M", "South", "tea;jam", "2.00;x", "3;1", f"{day};{day}"),         # 6.00, rejected
             ("Di Orr", "L", None, None, None, None, None)]
    rows = [(i, "f", i + 1, n, "", "", c, r, p, p and ";".join("k" for _ in p.split(";")), p and ";".join("d" for _ in p.split(";")), u, q, d)
            for i, (n, c, r, p, u, q, d) in enumerate(lines, 1)]
    export = spark.createDataFrame(rows, SCHEMAS["sales_export"])
    for _ in range(2):
        found = {r[0]: tuple(r)[1:] for r in reconcile_sales(export, str(tmp_path)).collect()}
    assert found == {"North": (16.0, 0.0, 7.0, 0.0, -9.0, 0.0), "South": (16.0, 6.0, 0.0, -2.0, 9.0, 17.0), "": (0.0,) * 6}


def test_week_shares_follow_last_year():
    flat = dict.fromkeys(range(-200, 1), 10)
    assert week_shares(flat, 0, 26) == pytest.approx(dict.fromkeys(range(1, 14), 1 / 26))
    busy = flat | dict.fromkeys(range(-51, -38), 30)
    assert week_shares(busy, 0, 13)[7] == pytest.approx(3 / 13)
    assert week_shares({0: 5}, 0, 13) == dict.fromkeys(range(1, 14), 1 / 13)


def test_forecasts_of_the_latest_weeks_do_not_know_them(spark, small_dir):
    t = load_tables(spark, small_dir)
    latest = t.order_line.join(t.product_dim, "product_id").agg(F.max("order_date")).first()[0]
    changed = t.order_line.withColumn("quantity", F.when(F.col("order_date") > latest - dt.timedelta(91), 99).otherwise(F.col("quantity")))
    frames = {"order_line": changed.select(*t.order_line.columns), "product_dim": t.product_dim}
    before, after = ({(r.ProductID, r.WeekStart): (r.Units, r.Forecast) for r in forecast_product_demand(x).collect()}
                     for x in (t, SalesTables(spark, small_dir, frames)))
    products = {p for p, _ in before}
    assert before.keys() == after.keys() and len(before) == 26 * len(products)
    for (product, start), (units, forecast) in before.items():
        assert forecast >= 0 and (units is None) == (start > latest)
        if start <= latest:
            assert after[product, start][1] == pytest.approx(forecast)
    sold = t.order_line.where(F.col("order_date") > latest - dt.timedelta(91)).join(t.product_dim, "product_id").agg(F.sum("quantity")).first()[0]
    assert sum(u for u, _ in before.values() if u) == sold
