"""Stored results and streaming state outlive the application that made them."""

import subprocess
import sys

ONE_RUN = """
import sys
from basketry import build_session, load_tables
from basketry.streaming.feed import FeedPipeline
feed, work = sys.argv[1:]
spark = build_session(master="local[2]", shuffle_partitions=2, extra_conf={"spark.checkpoint.dir": work})
log = FeedPipeline(load_tables(spark, feed), feed_path=feed).deduplicate()
batches = spark.read.parquet(FeedPipeline(load_tables(spark, feed), feed_path=feed).log_path).where("batch_id >= 0")
print("EVENTS", sorted(r.event_id for r in log.collect()), batches.select("batch_id").distinct().count())
"""


def run(feed, work):
    done = subprocess.run([sys.executable, "-c", ONE_RUN, str(feed), str(work)], capture_output=True, text=True, timeout=240)
    return next((line for line in done.stdout.splitlines() if line.startswith("EVENTS")), done.stderr[-2000:])


def test_another_application_takes_in_only_new_files(spark, tmp_path):
    feed = tmp_path / "feed"

    def deliver(*ids):
        rows = ", ".join(f"({i}L, 1L, 1L, 1, 'placed', timestamp'2016-05-01', timestamp'2016-05-01')" for i in ids)
        (spark.sql(f"SELECT * FROM VALUES {rows} AS t(event_id, customer_id, product_id, quantity, status, order_ts, received_ts)")
         .coalesce(1).write.mode("append").parquet(str(feed)))

    deliver(1, 2)
    assert run(feed, tmp_path / "work") == "EVENTS [1, 2] 1"
    deliver(2, 3)
    assert run(feed, tmp_path / "work") == "EVENTS [1, 2, 3] 2"
