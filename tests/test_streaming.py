"""Streaming jobs over a made-up order feed: redeliveries count once with their earliest
copy, restarts neither lose nor repeat events, and new feed files are picked up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from basketry.sources.tables import SCHEMAS, SalesTables
from basketry.streaming import feed

UTC = dt.timezone.utc


def ts(day, hour, minute=0):
    return dt.datetime(2016, 4, day, hour, minute, tzinfo=UTC)


# Made-up events: event 1 is delivered twice, event 3 has no customer, event 4 is cancelled,
# event 5 arrives two hours late, event 6 names a product missing from the product table.
FIRST_FILE = [
    (1, 7, 100, 2, "placed", ts(1, 10), ts(1, 10, 5)),
    (2, 7, 101, 1, "placed", ts(1, 12), ts(1, 12, 1)),
    (3, None, 100, 4, "placed", ts(1, 12), ts(1, 12, 2)),
    (4, 8, 100, 3, "cancelled", ts(2, 9), ts(2, 9, 1)),
    (1, 7, 100, 2, "placed", ts(1, 10), ts(1, 11, 30)),
]
SECOND_FILE = [
    (5, 8, 101, 5, "placed", ts(2, 8), ts(2, 10, 30)),
    (6, 8, 999, 1, "placed", ts(2, 9, 30), ts(2, 9, 31)),
    (2, 7, 101, 1, "placed", ts(1, 12), ts(3, 0)),
]


@pytest.fixture()
def setup(spark, tmp_path):
    root = tmp_path / "data"
    dims = {
        "region_dim": [(1, "North")],
        "country_dim": [(1, "Nowhere", 1)],
        "category_dim": [(1, "Tea", "Leaves")],
        "product_dim": [(100, "Green", None, 1), (101, "Black", None, 1)],
        "customer_dim": [(7, "A", "B", "x", "y", 1), (8, "C", "D", "x", "y", 1)],
    }
    from decimal import Decimal
    dims["product_dim"] = [(100, "Green", Decimal("1.50"), 1), (101, "Black", Decimal("2.25"), 1)]
    dims["order_line"] = [(1, 7, 101, dt.date(2016, 4, 9), 2), (2, 8, 101, dt.date(2015, 4, 9), 1)]
    for name, rows in dims.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(str(root / f"{name}.parquet"))
    feed_dir = tmp_path / "feed"
    spark.createDataFrame(FIRST_FILE, SCHEMAS["order_feed"]).coalesce(1).write.parquet(str(feed_dir))
    tables = SalesTables(spark, str(root))
    return tables, feed_dir, tmp_path / "state"


def collect(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_dedup_keeps_earliest_copy_and_survives_restart(spark, setup):
    tables, feed_dir, state = setup
    pipe = feed.FeedPipeline(tables, str(feed_dir), str(state))
    first = pipe.deduplicate()
    assert collect(first, "event_id") == [(1,), (2,), (3,), (4,)]
    assert first.filter("event_id = 1").first()["received_ts"].replace(tzinfo=None) == dt.datetime(2016, 4, 1, 10, 5)
    again = feed.FeedPipeline(tables, str(feed_dir), str(state)).deduplicate()
    assert again.count() == 4


def add_second_file(spark, feed_dir):
    spark.createDataFrame(SECOND_FILE, SCHEMAS["order_feed"]).coalesce(1).write.mode("append").parquet(str(feed_dir))


def test_new_files_are_folded_in_once(spark, setup):
    tables, feed_dir, state = setup
    assert feed.FeedPipeline(tables, str(feed_dir), str(state)).deduplicate().count() == 4
    add_second_file(spark, feed_dir)
    events = feed.FeedPipeline(tables, str(feed_dir), str(state)).deduplicate()
    assert collect(events, "event_id") == [(1,), (2,), (3,), (4,), (5,), (6,)]


def test_consumers_final_state(spark, setup):
    tables, feed_dir, state = setup
    add_second_file(spark, feed_dir)
    src = str(feed_dir)
    regions = feed.stream_region_totals(tables, src)
    # placed events with customers: 1 (2 x 1.50), 2 (1 x 2.25), 5 (5 x 2.25); 6 has no product
    assert collect(regions, "Region", "Events", "Units", "Sales") == [("North", 3, 8, 16.5)]
    again = feed.stream_region_totals(tables, src)
    assert collect(again, "Region", "Events", "Units", "Sales") == [("North", 3, 8, 16.5)]
    hourly = feed.stream_hourly_sales(tables, src)
    # event 5 is late (received 2.5 hours after it was placed); event 6 counts without sales
    got = {r["window_start"].hour: (r["Events"], r["Units"], r["Sales"]) for r in hourly.collect()}
    assert got == {10: (1, 2, 3.0), 12: (1, 1, 2.25), 9: (1, 1, None)}
    rate = feed.stream_cancellation_rate(tables, src)
    assert collect(rate, "day", "Events", "Cancelled") == [
        (dt.date(2016, 4, 1), 3, 0), (dt.date(2016, 4, 2), 3, 1)]
    lines = feed.stream_feed_to_order_lines(tables, src)
    assert collect(lines, "order_id") == [(1,), (2,), (5,), (6,)]
    gaps = feed.stream_longest_gap(tables, src)
    assert collect(gaps, "customer_id", "Events", "MaxGapMinutes") == [(7, 2, 120.0), (8, 2, 90.0)]
    top = feed.stream_top_products_daily(tables, src)
    assert collect(top, "day", "product_id", "Units", "Rank") == [
        (dt.date(2016, 4, 1), 100, 2, 1), (dt.date(2016, 4, 1), 101, 1, 2),
        (dt.date(2016, 4, 2), 101, 5, 1), (dt.date(2016, 4, 2), 999, 1, 2)]
    distinct = feed.approx_feed_hourly_distinct_customers(tables, src)
    assert distinct.agg(F.sum("Customers")).first()[0] == 4


def deliver(spark, feed_dir, rows):
    spark.createDataFrame(rows, SCHEMAS["order_feed"]).coalesce(1).write.mode("append").parquet(str(feed_dir))


def results(tables, src):
    """What every job returns for the feed so far."""
    jobs = (feed.stream_region_totals, feed.stream_cancellation_rate, feed.stream_feed_to_order_lines, feed.stream_longest_gap,
            feed.stream_top_products_daily, feed.stream_feed_dedup, feed.stream_dashboard_cube)
    return {job.__name__: sorted(map(str, job(tables, src).collect())) for job in jobs}


def test_an_earlier_copy_in_a_later_file_corrects_all_results(spark, setup, tmp_path):
    tables, feed_dir, _ = setup
    results(tables, str(feed_dir))
    feed.stream_hourly_sales(tables, str(feed_dir))
    # An earlier copy of event 2 with another customer, product and quantity, and one of event 1 that was cancelled.
    earlier = [(2, 8, 100, 7, "placed", ts(1, 12), ts(1, 12, 0)), (1, 7, 100, 2, "cancelled", ts(1, 10), ts(1, 10, 1))]
    deliver(spark, feed_dir, earlier)
    assert feed.stream_feed_dedup(tables, str(feed_dir)).where("event_id = 2").first()["quantity"] == 7
    together = tmp_path / "together"
    deliver(spark, together, [*FIRST_FILE, *earlier])
    assert results(tables, str(feed_dir)) == results(tables, str(together))
    # Hours that were closed before stay as they are.
    hours = collect(feed.stream_hourly_sales(tables, str(feed_dir)), "window_start", "Events", "Units")
    assert [(r[0].hour, *r[1:]) for r in hours] == [(10, 1, 2), (12, 1, 1)]
    # The same copies once more change nothing.
    deliver(spark, feed_dir, earlier)
    assert results(tables, str(feed_dir)) == results(tables, str(together))


def test_a_late_event_splits_the_longest_gap(spark, setup):
    tables, feed_dir, _ = setup

    def gaps():
        return collect(feed.stream_longest_gap(tables, str(feed_dir)), "customer_id", "Events", "MaxGapMinutes")

    deliver(spark, feed_dir, [(10, 7, 100, 1, "placed", ts(1, 22), ts(1, 22)), (11, 8, 100, 1, "placed", ts(1, 1), ts(1, 1))])
    assert gaps() == [(7, 3, 600.0)]
    deliver(spark, feed_dir, [(12, 7, 100, 1, "placed", ts(1, 15), ts(3, 1)), (13, 7, 100, 1, "placed", ts(1, 15), ts(3, 1))])
    assert gaps() == [(7, 5, 420.0)]
    deliver(spark, feed_dir, [(14, 8, 100, 1, "placed", ts(1, 1), ts(3, 2))])
    assert gaps() == [(7, 5, 420.0), (8, 2, 0.0)]


def test_closed_hours_do_not_depend_on_the_split_and_are_written_once(spark, setup, tmp_path):
    tables, _, _ = setup
    rows = [(i, 7, 100, 1, "placed" if i % 5 else "cancelled", ts(1, i // 6, i % 6 * 10), ts(1, i // 6, i % 6 * 10 + 3)) for i in range(60)]
    rows += [(i + 100, 7, 101, 1, "placed", ts(1, i), ts(1, i + 1)) for i in range(0, 9, 2)]
    rows.sort(key=lambda row: row[-1])

    def final(name, sizes):
        at = 0
        for size in sizes:
            deliver(spark, tmp_path / name, rows[at:at + size])
            at += size
            found = collect(feed.stream_hourly_sales_final(tables, str(tmp_path / name)), "window_start", "Events", "Units", "Sales")
        return found

    whole = final("whole", [len(rows)])
    # The latest order is placed at 9:50, so the watermark is 8:50.
    assert [r[0].hour for r in whole] == list(range(8)) and whole[0][1:] == (5, 5, 8.25)
    assert final("split", [7, 20, 1, len(rows) - 28]) == whole
    everything = feed.stream_hourly_sales(tables, str(tmp_path / "split"))
    assert [r["window_start"].hour for r in everything.collect()] == list(range(10))
