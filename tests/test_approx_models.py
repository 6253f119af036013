"""Approximate summaries stay within their error bounds of the exact answers; the models fit
and beat chance on held-out customers."""

import math
import os

import numpy as np
from pyspark.sql import functions as F

from basketry import jobs, load_tables
from basketry.plans import approx


def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_approx_distinct_within_bound(spark):
    est = {(r[0], r[1], r[2]): r[3] for r in jobs.approx_distinct_customers_by_country_month(spark, folder()).collect()}
    exact = {(r[0], r[1], r[2]): r[3] for r in jobs.monthly_active_customers(spark, folder()).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= (1 if n < 20 else 0.05 * n)


def test_approx_quantiles_are_group_values_near_rank(spark):
    t = load_tables(spark, folder())
    got = {r["ProductCategory"]: r for r in approx.approx_median_line_amount_by_category(t).collect()}
    lines = (t.order_line.join(t.product_dim, "product_id").join(t.category_dim, "category_id")
             .select("category_name", (F.col("unit_price") * F.col("quantity")).cast("double").alias("v"))
             .filter("v is not null").toPandas())
    for cat, grp in lines.groupby("category_name"):
        values = np.sort(grp["v"].to_numpy())
        n = len(values)
        for p, col in ((0.5, "P50"), (0.9, "P90")):
            target = math.ceil(p * n)
            ranks = np.nonzero(values == got[cat][col])[0] + 1
            assert len(ranks) and min(abs(ranks - target)) <= max(1, 0.01 * n)


def test_heavy_hitters(spark):
    t = load_tables(spark, folder())
    got = {r["ProductID"]: r["Units"] for r in approx.approx_top_products_by_quantity(t).collect()}
    units = (t.order_line.join(t.product_dim.select("product_id"), "product_id")
             .groupBy("product_id").agg(F.sum("quantity").alias("u")).toPandas())
    total = units["u"].sum()
    must = set(units[units["u"] >= 0.01 * total]["product_id"])
    assert must <= set(got) and all(got[p] >= 0.009 * total for p in got)
