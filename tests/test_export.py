"""Normalization of the raw export, checked on small hand-made exports whose expected tables
were worked out by hand from the loading rules."""

import datetime as dt
import time
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from basketry import jobs
from basketry.operators.wrangle import dedupe_first_seen, unnest_linked_lists
from basketry.plans.export import ExportNormalizer, load_raw_lines
from basketry.sources.tables import SCHEMAS

FIELDS = ("name", "address", "city", "country", "region", "product_names", "product_categories",
          "category_descriptions", "unit_prices", "quantities", "order_dates")

# A made-up six-line export: a repeated name, a one-word name, conflicting prices, a country
# named with two regions and a region without countries.
SIX_LINES = [
    ("Zoe Park", "1 Elm St", "Leeds", "UK", "Isles", "Tea;Jam;Tea", "Drinks;Spreads;Drinks",
     "Hot, cold;Sweet;Hot, cold", "2.50;1.25;2.50", "1;2;3", "20200110;20200120;20200130"),
    ("Ana de Luz", "5 l'Eau, B", "Porto", "Portugal", "South", "Tea;Oil", "Drinks;Spreads",
     "Other;Other", "9.99;10.00", "1;1", "20200331;20200331"),
    ("Bo Li", "2 Oak St", "Austin", "USA", "North", "Oil", "Spreads", "Sweet", "10.00", "1", "20200401"),
    ("Bo Li", "3 Ash St", "Lugo", "Spain", "South", "Nut", "Spreads", "Sweet", "3.25", "1", "20210105"),
    ("Mono", "4 Fir St", "York", "UK", "West", "Jam", "Spreads", "Sweet", "1.25", "8", "20200229"),
    ("Cy Ng", "6 Yew St", "Reno", "USA", "North", "Jam", "Spreads", "Sweet", "1.25", "1", "20201231"),
]


def export_frame(spark, lines):
    rows = [(i, "exports/f.tsv", i + 1, *line) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, SCHEMAS["sales_export"])


@pytest.fixture()
def six(spark):
    return ExportNormalizer(export_frame(spark, SIX_LINES))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_regions_countries(six):
    assert rows(six.regions) == [(1, "Isles"), (2, "North"), (3, "South"), (4, "West")]
    assert rows(six.countries) == [(1, "Portugal", 3), (2, "Spain", 3), (3, "UK", 1), (4, "USA", 2)]


def test_customers_are_per_line_and_lookup_takes_highest(six):
    got = rows(six.customers.select("CustomerID", "FirstName", "LastName", "CountryID"))
    assert got == [(1, "Ana", "de Luz", 1), (2, "Bo", "Li", 4), (3, "Bo", "Li", 2), (4, "Cy", "Ng", 4),
                   (5, "Mono", "", 3), (6, "Zoe", "Park", 3)]
    lookup = dict(rows(six.customer_lookup))
    assert lookup["Bo Li"] == 3 and lookup["Mono "] == 5


def test_categories_and_products_keep_first_seen(six):
    assert rows(six.categories) == [(1, "Drinks", "Hot, cold"), (2, "Spreads", "Sweet")]
    assert rows(six.products) == [(1, "Jam", Decimal("1.25"), 2), (2, "Nut", Decimal("3.25"), 2),
                                  (3, "Oil", Decimal("10.00"), 2), (4, "Tea", Decimal("2.50"), 1)]


def test_order_detail_numbers_kept_items_in_source_order(six):
    d = dt.date
    assert rows(six.order_detail) == [
        (1, 6, 4, d(2020, 1, 10), 1), (2, 6, 1, d(2020, 1, 20), 2), (3, 6, 4, d(2020, 1, 30), 3),
        (4, 1, 4, d(2020, 3, 31), 1), (5, 1, 3, d(2020, 3, 31), 1), (6, 3, 3, d(2020, 4, 1), 1),
        (7, 3, 2, d(2021, 1, 5), 1), (8, 4, 1, d(2020, 12, 31), 1)]
    assert rows(six.lost_lines) == [(5, "Mono", 1)]


def test_region_totals_from_export(six):
    assert rows(six.region_totals) == [("Isles", 12.5), ("North", 1.25), ("South", 25.75)]


def test_conflicts_and_repeated_names(six):
    got = rows(six.first_seen_conflicts)
    assert ("product_price", "Tea", 2, "2.50") in got
    assert ("country_region", "UK", 2, "Isles") in got
    assert rows(six.repeated_names) == [("Bo Li", 2, 2, 4)]


def line(**over):
    base = dict(zip(FIELDS, ("Al Bo", "1 St", "Town", "Land", "Zone", "Tea;Jam", "Drinks;Spreads",
                             "Hot;Sweet", "1.00;2.00", "1;2", "20200101;20200102")))
    base.update(over)
    return tuple(base[f] for f in FIELDS)


@pytest.mark.parametrize("over,reason", [
    ({}, None),
    ({"quantities": "1"}, "short_list"),
    ({"quantities": "1;2;3"}, None),
    ({"category_descriptions": "Hot"}, "short_list"),
    ({"order_dates": "20200230;20200102"}, "bad_date"),
    ({"order_dates": "202011;20200102"}, "bad_date"),
    ({"order_dates": " 20200101 ;20200102\r"}, None),
    ({"order_dates": "20200101;20200102;junk"}, None),
    ({"quantities": "5.0;2"}, "bad_quantity"),
    ({"quantities": "99999999999;2"}, "bad_quantity"),
    ({"unit_prices": "1.00;abc"}, "bad_price"),
    ({"unit_prices": "1.;.50"}, None),
    ({f: None for f in FIELDS[5:]}, None),
])
def test_validation_rules(spark, over, reason):
    norm = ExportNormalizer(export_frame(spark, [line(**over)]))
    got = norm.quarantine.select("reason").collect()
    assert [r["reason"] for r in got] == ([] if reason is None else [reason])


def test_typed_items_trim_and_cut_to_product_list(spark):
    norm = ExportNormalizer(export_frame(spark, [line(quantities=" 7 ;2;9", order_dates="20200101\r;20200102")]))
    items = norm.items.orderBy("position").collect()
    assert [(r["position"], r["quantity"], r["order_date"]) for r in items] == [
        (1, 7, dt.date(2020, 1, 1)), (2, 2, dt.date(2020, 1, 2))]


def test_write_all_is_repeatable(spark, tmp_path):
    norm = ExportNormalizer(export_frame(spark, SIX_LINES))
    first = dict(rows(norm.write_all(str(tmp_path / "t"))))
    again = ExportNormalizer(export_frame(spark, SIX_LINES)).write_all(str(tmp_path / "t"))
    assert dict(rows(again)) == first
    assert first == {"Region": 4, "Country": 4, "Customer": 6, "ProductCategory": 2, "Product": 4,
                     "OrderDetail": 8, "Quarantine": 0}
    detail = spark.read.parquet(str(tmp_path / "t" / "OrderDetail"))
    assert detail.agg(F.sum("QuantityOrdered")).first()[0] == 11


def test_quarantine_summary_counts_lines_and_items_per_file_and_reason(spark):
    # Made-up lines: two files, each with a good line, a short list and a bad date.
    good = SIX_LINES[2]
    short = (*good[:5], "Oil;Tea", "Spreads", "Sweet", "10.00", "1", "20200401")
    bad_date = (*good[:5], "Oil;Tea;Jam", "Spreads;Drinks;Spreads", "Sweet;Hot;Sweet",
                "10.00;2.50;1.25", "1;1;1", "20200401;20201332;20200402")
    lines = [("a.tsv", good), ("a.tsv", short), ("a.tsv", bad_date), ("a.tsv", short),
             ("b.tsv", bad_date), ("b.tsv", good)]
    rows_in = [(i, f, i + 1, *line) for i, (f, line) in enumerate(lines, 1)]
    norm = ExportNormalizer(spark.createDataFrame(rows_in, SCHEMAS["sales_export"]))
    assert rows(norm.quarantine_summary) == [("a.tsv", "bad_date", 1, 3, 4, 4),
                                             ("a.tsv", "short_list", 2, 4, 3, 5),
                                             ("b.tsv", "bad_date", 1, 3, 6, 6)]


def test_raw_lines_are_accounted_for_by_file(spark, tmp_path):
    """Made-up lines: one sound, one without orders, one cut off, one with a stray tab, one empty
    and one with an impossible date."""
    sound = "Ann Lee\t1 St\tX\tL\tR\tTea;Jam\tDrinks;Food\tHot;Sweet\t1.25;2.00\t3;1\t20200101;20200102"
    files = {"a": ["header", sound, "Bo Ray\t2 St\tY\tL\tR\t\t\t\t\t\t", sound[:30], sound.replace("1 St", "1\tSt"), ""],
             "b": ["header", sound.replace("20200102", "20200230")], "c": ["header"]}
    rows = [(f, no, line) for f, lines in files.items() for no, line in enumerate(lines, 1)]
    lines = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "line_id long, source_file string, line_no long, line string")
    for _ in range(2):
        got = load_raw_lines(lines, str(tmp_path)).select("source_file", "Lines", "Malformed", "Rejected", "OrderLines", "Total")
        assert sorted(map(tuple, got.collect())) == [("a", 5, 3, 0, 2, 5.75), ("b", 1, 0, 1, 0, 0.0), ("c", 0, 0, 0, 0, 0.0)]
    assert spark.read.parquet(str(tmp_path / "Customer")).count() == 2


def test_a_replaced_export_is_read_again(spark, tmp_path):
    folder = str(tmp_path)

    def replace(region):
        row = (1, "f", 2, "Ann Lee", "1 St", "X", "L", region, None, None, None, None, None, None)
        pq.write_table(spark.createDataFrame([row], SCHEMAS["sales_export"]).toArrow(), f"{folder}/sales_export.parquet")

    for region in ("North", "South"):
        replace(region)
        spark.catalog.refreshByPath(folder)
        assert [r["Region"] for r in jobs.export_region_table(spark, folder).collect()] == [region]
    jobs.normalize_sales_export(spark, folder)
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_first_seen_values_do_not_sort_the_rows(spark):
    rows = [("a", "x", 2, 1), ("a", "y", 1, 3), ("a", "z", 1, 2), ("b", None, 5, 1), ("b", "x", 5, 2), (None, "q", 2**40, 9)] * 3
    df = spark.createDataFrame(rows, "k string, v string, line_id long, position int")
    first = dedupe_first_seen(df, ["k"], ["v"], ["line_id", "position"])
    assert sorted(map(tuple, first.collect()), key=str) == sorted([("a", "z"), ("b", None), (None, "q")], key=str)
    plan = first._jdf.queryExecution().sparkPlan().toString()
    below = plan[plan.index("HashAggregate(keys=[k#"):]
    assert "_place" in below and "Sort" not in below


def test_long_lists_are_unnested_in_one_pass(spark):
    """A made-up line of 60,000 items; split again for every item, it took minutes instead of seconds."""
    n = 60_000
    names, prices = ";".join(f"p{i}" for i in range(n)), ";".join(f"{i}.50" for i in range(n - 1))
    lines = spark.createDataFrame([(1, names, prices, "1;2;3"), (2, None, "1", "1"), (3, "a;", None, "7;8;9")],
                                  "line_id int, names string, prices string, counts string")
    start = time.monotonic()
    items = unnest_linked_lists(lines, "names", ["prices", "counts"], ["line_id"]).collect()
    assert time.monotonic() - start < 20
    long = [tuple(r)[1:] for r in items if r.line_id == 1]
    assert long == [(i + 1, f"p{i}", f"{i}.50" if i < n - 1 else None, str(i + 1) if i < 3 else None) for i in range(n)]
    assert [tuple(r) for r in items if r.line_id != 1] == [(3, 1, "a", None, "7"), (3, 2, "", None, "8")]
