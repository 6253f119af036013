"""The distributed global orderings give the same answers as single-task windows, whatever
the partitioning, including ties and nulls."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from basketry.operators import ordering


@pytest.fixture()
def frame(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", "c", None]), rng.choice([None, 1, 2, 2, 3, 5, 8]))
            for i in range(400)]
    return spark.createDataFrame(rows, "id long, g string, v int").repartition(7)


def test_positions_follow_total_order(frame):
    got = ordering.global_positions(frame, [F.col("v").desc_nulls_last(), F.col("id")], "pos")
    want = frame.withColumn("pos", F.row_number().over(
        Window.orderBy(F.col("v").desc_nulls_last(), F.col("id"))))
    assert sorted(got.select("id", "pos").collect()) == sorted(want.select("id", "pos").collect())


def test_positions_do_not_depend_on_partitions(frame):
    order = [F.col("g").asc_nulls_first(), F.col("id")]
    a = ordering.global_positions(frame.coalesce(1), order, "pos", partitions=1)
    b = ordering.global_positions(frame.repartition(13), order, "pos", partitions=5)
    assert sorted(a.select("id", "pos").collect()) == sorted(b.select("id", "pos").collect())


def test_running_sum(frame):
    order = [F.col("id")]
    got = ordering.global_running_sum(frame, order, "v", "pos", "run")
    rows = sorted(frame.collect(), key=lambda r: r["id"])
    total, want = 0, {}
    for i, r in enumerate(rows, 1):
        total += r["v"] or 0
        want[r["id"]] = (i, total)
    assert {r["id"]: (r["pos"], r["run"]) for r in got.collect()} == want


def test_rank_within_matches_sql_rank(frame):
    got = ordering.rank_within(frame, ["g"], "v", "rk")
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    want = frame.withColumn("rk", F.rank().over(w))
    assert sorted(got.select("id", "rk").collect()) == sorted(want.select("id", "rk").collect())
