"""Jobs that store tables and files: what they save reads back as it was, and a rerun replaces it."""

import os

import pytest
from pyspark.sql import functions as F

from basketry import jobs, load_tables
from basketry.plans import customer_sync, publish
from basketry.sources.sinks import read_csv_result
from basketry.sources.tables import SCHEMAS, read_table


def rows(df):
    return sorted(map(str, df.collect()))


def test_published_files_read_back_as_the_tables_and_reports(spark, small_dir, tmp_path):
    lines = read_table(spark, small_dir, "raw_export")
    for _ in range(2):
        counts = dict(tuple(r) for r in publish.publish_raw_export(lines, str(tmp_path)).collect())
    assert len(counts) == 17 and counts["OrderDetail"] > 100 and counts["customer_lifetime_total"] == 1
    t = publish.loaded_tables(spark, str(tmp_path / "tables"))
    results = {name: build(t) for name, build in publish.REPORTS.items()}
    results |= {name: spark.read.parquet(str(tmp_path / "tables" / name)) for name in publish.LOADED_TABLES.values()}
    for name, result in results.items():
        saved = read_csv_result(spark, str(tmp_path / "published" / name), result.schema)
        assert saved.count() == counts[name] == result.count()
        # Empty and missing text cannot be told apart in every reader of such files.
        texts = [f.name for f in result.schema if f.dataType.simpleString() == "string"]
        assert rows(saved.fillna("", texts)) == rows(result.fillna("", texts)), name
        text = "".join(r[0] for r in spark.read.text(str(tmp_path / "published" / name)).limit(1).collect())
        assert text == ",".join(result.columns)


def test_flat_table_adds_up_to_category_sales(spark, small_dir, tmp_path):
    t = load_tables(spark, small_dir)
    for _ in range(2):
        flat = publish.sales_flat_table(t, str(tmp_path / "flat"))
    sales = flat.groupBy("ProductCategory").agg(F.round(F.sum("Total"), 2).alias("s"))
    got = {r["ProductCategory"]: r["s"] for r in sales.collect()}
    for r in jobs.category_sales(spark, small_dir).collect():
        assert got[r[0]] == pytest.approx(r[1], abs=1)


def test_a_second_sync_changes_nothing_and_new_ids_follow_the_highest(spark):
    # Made-up customers and export lines.
    customers = spark.createDataFrame([(3, "Ann", "Lee", "1 St", None, 1), (5, "Ann", "Lee", "2 St", "X", 1),
                                       (4, "Bo", "", "", "", 2)], SCHEMAS["customer_dim"])
    lines = [(1, "Ann Lee", "old", "X", "L"), (2, "Ann Lee", "2 St", None, "L"), (3, "Cy Ray", "9 St", "Y", "L"),
             (4, "Bo", None, "", "M"), (5, "Ann Lee", "1 St", "Z", "M"), (6, None, "a", "b", "L"), (7, "Di Orr", "a", "b", "nowhere")]
    export = spark.createDataFrame(lines, "line_id long, name string, address string, city string, country string")
    countries = spark.createDataFrame([("L", 1), ("M", 2)], "country string, country_id long")
    described = customer_sync.described_customers(export, countries)
    synced = customer_sync.sync_customers(customers, described, 20)
    assert sorted(tuple(r) for r in synced.select("customer_id", "first_name", "address", "city", "country_id", "Change").collect()) == [
        (3, "Ann", "1 St", None, 1, "unchanged"), (4, "Bo", "", "", 2, "unchanged"), (5, "Ann", "2 St", "", 1, "updated"),
        (21, "Ann", "1 St", "Z", 2, "added"), (22, "Cy", "9 St", "Y", 1, "added")]
    again = customer_sync.sync_customers(synced.drop("Change"), described, 22)
    assert rows(again.drop("Change")) == rows(synced.drop("Change"))
    assert {r["Change"] for r in again.collect()} == {"unchanged"}


def test_dashboard_extracts_are_stored_as_computed(spark, small_dir, tmp_path):
    t = load_tables(spark, small_dir)
    counts = dict(tuple(r) for r in publish.refresh_dashboard_extracts(t, str(tmp_path)).collect())
    assert counts.keys() == publish.DASHBOARD.keys()
    for name, build in publish.DASHBOARD.items():
        stored = publish.stored_extract(t, name, str(tmp_path))
        assert rows(stored) == rows(build(t)) and stored.count() == counts[name]
    assert os.path.isdir(tmp_path / "category_sales")
