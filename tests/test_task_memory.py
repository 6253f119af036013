"""Jobs over order lines hold few rows in each task, whatever the number of lines it reads."""

import re

import pytest
from pyspark.sql import functions as F

from basketry import load_tables
from basketry.plans import cube, customers, dashboard, lines, quality
from compare import rows_of, same_rows

BY_PLACE = {
    "top_products_per_category": dashboard.top_products_per_category,
    "category_sales": dashboard.category_sales,
    "category_rank_in_country": dashboard.category_rank_in_country,
    "product_rank_in_region": customers.product_rank_in_region,
    "top_sellers_by_quantity": dashboard.top_sellers_by_quantity,
    "headline_leaders": dashboard.headline_leaders,
    "sales_cube": lambda t: cube.sales_cube(t, t.order_line.withColumn("change", F.lit(1))),
}


def physical_plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


@pytest.mark.parametrize("name", BY_PLACE)
def test_lines_are_summed_by_place_and_not_by_customer(spark, small_dir, monkeypatch, name):
    few = BY_PLACE[name](load_tables(spark, small_dir))
    by_customer = r"Aggregate\(keys=\[[^]]*customer_id"
    assert not re.search(by_customer, physical_plan(few))
    monkeypatch.setattr(lines, "CUSTOMER_BROADCAST_ROWS", 0)
    many = BY_PLACE[name](load_tables(spark, small_dir))
    assert re.search(by_customer, physical_plan(many))
    assert same_rows(rows_of(many.collect()), rows_of(few.collect())) is None


@pytest.mark.parametrize("limit", [0, lines.CUSTOMER_BROADCAST_ROWS])
def test_lines_taken_back_leave_the_cube(spark, small_dir, monkeypatch, limit):
    monkeypatch.setattr(lines, "CUSTOMER_BROADCAST_ROWS", limit)
    t = load_tables(spark, small_dir)
    added = t.order_line.withColumn("change", F.lit(1))
    taken_back = t.order_line.where("order_id % 3 = 0").withColumn("change", F.lit(-1))
    kept = cube.merge_cubes(cube.sales_cube(t, added).unionByName(cube.sales_cube(t, taken_back)))
    assert same_rows(rows_of(kept.collect()), rows_of(cube.sales_cube(t, added.where("order_id % 3 <> 0")).collect())) is None


def test_repeated_lines_are_counted_after_they_are_dealt_out(spark, small_dir):
    found = quality.duplicate_order_lines(load_tables(spark, small_dir))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan.split("Exchange")[-1]


@pytest.mark.parametrize("limit", [0, lines.CUSTOMER_BROADCAST_ROWS])
def test_lines_of_the_cube_are_dealt_out_before_they_are_summed(spark, small_dir, monkeypatch, limit):
    monkeypatch.setattr(lines, "CUSTOMER_BROADCAST_ROWS", limit)
    monkeypatch.setattr(lines, "ROWS_PER_TASK", 1000)
    t = load_tables(spark, small_dir)
    plan = physical_plan(cube.sales_cube(t, t.order_line.withColumn("change", F.lit(1))))
    assert re.search(r"partial_sum\(quantity[^\n]*\n[ :+-]*Exchange hashpartitioning\(", plan)
