"""Structured Streaming jobs over the order event feed.

The feed delivers order events in arrival order, and some events are delivered twice.  Two
stages keep every job exactly-once and restartable from its checkpoint:

1. **Deduplication.**  A streaming aggregation keyed by ``event_id`` keeps, in its state store,
   the copy with the earliest ``received_ts``.  In update mode each micro-batch reports the
   keys it touched, and the event log notes what changed: a new event is one row with ``change``
   1.  If a batch brings an earlier copy of a known event, the log takes the old copy back
   with a row of ``change`` -1 and adds the new one.  A replayed batch overwrites its own
   ``batch_id=<n>`` folder.  The state has no time bound, because redeliveries may come
   arbitrarily late.
2. **Consumers.**  Each job reads the event log as a stream (its own checkpoint records which
   files it has consumed), computes a per-batch partial result, and writes it under its own
   ``batch_id=<n>`` folder.  The final state is the merge of all partials: sums of counts and
   of exact amounts in cents, each times ``change``, and unions of HyperLogLog sketches.

Time columns are handled as UTC instants, independent of the session time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.calendar import utc_date, utc_hour_start
from basketry.functions.money import cents_to_double, line_cents, money, price_cents
from basketry.operators.joins import CUSTOMER_BROADCAST_ROWS, broadcast_checked
from basketry.plans.cube import CUBE_KEYS, CUBE_SUMS, merge_cubes, sales_cube
from basketry.plans.lines import customer_places
from basketry.session import data_set_key, work_path
from basketry.sources.sinks import read_written, write_table
from basketry.sources.tables import SCHEMAS, SalesTables

FEED_SCHEMA = SCHEMAS["order_feed"]
FEED_COLUMNS = FEED_SCHEMA.fieldNames()
LOG_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField("change", T.IntegerType()),
                           T.StructField("batch_id", T.LongType())])
# An event arriving more than this long after it was placed is late for the hourly windows.
LATE_AFTER = "1 hour"
# Feed files taken in one micro-batch.
FILES_PER_BATCH = 256
# Folders that customers' order times are dealt into.
TIMELINE_FOLDERS = 16


def read_feed_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the feed's Parquet files (a folder, or a single file) with the fixed schema."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", FILES_PER_BATCH)
    if path.rstrip("/").endswith(".parquet") and "/" in path:
        parent, name = path.rstrip("/").rsplit("/", 1)
        # A single file is watched through a one-file glob on its folder.
        return reader.option("basePath", parent).parquet(f"{parent}/{name[:-1]}[{name[-1]}]")
    return reader.parquet(path)


def _empty_partition(spark: SparkSession, path: str, schema: T.StructType) -> None:
    """Make sure a batch-partitioned table exists (with its schema) before the first batch."""
    empty = spark.createDataFrame([], T.StructType([f for f in schema.fields if f.name != "batch_id"]))
    empty.write.mode("ignore").parquet(f"{path}/batch_id=-1")


def in_force(changes: DataFrame, key: str) -> DataFrame:
    """The rows of a change log that were added and not taken back.

    Only rows whose ``key`` has a taken-back row are counted up; these are few.
    """
    columns = [c for c in changes.columns if c != "change"]
    mended = changes.where("change < 0").select(key).distinct()
    counted = changes.join(mended, key, "left_semi").groupBy(*columns).agg(F.sum("change").alias("_times"))
    return (changes.join(mended, key, "left_anti").select(*columns)
            .unionByName(counted.where("_times > 0").select(*columns)))


PROGRESS_SCHEMA = T.StructType([T.StructField("event_time", T.TimestampType()), T.StructField("batch_id", T.LongType())])

# Sums that partial results of sales carry; ``priced`` counts the events that have a price.
SUMS = ("events", "units", "sales", "priced")


def _sums_schema(*keys: T.StructField) -> T.StructType:
    return T.StructType([*keys, *(T.StructField(name, T.LongType()) for name in SUMS)])


def _summed_changes() -> list[Column]:
    """Sums over changed events that carry ``price_cents``."""
    amounts = (F.col("change"), F.col("change") * F.col("quantity"), F.col("change") * line_cents(),
               F.when(F.col("price_cents").isNotNull(), F.col("change")))
    return [F.coalesce(F.sum(amount), F.lit(0)).cast("bigint").alias(name) for name, amount in zip(SUMS, amounts)]


def _merged(parts: DataFrame, *keys: str) -> DataFrame:
    """Events, Units and Sales (null where no event has a price) per ``keys`` that have any event."""
    total = parts.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in SUMS]).where("events > 0")
    return total.select(*keys, F.col("events").alias("Events"), F.col("units").alias("Units"),
                        F.when(F.col("priced") > 0, money(F.col("sales"), 2)).alias("Sales"))


class FeedPipeline:
    """The deduplicated event log of one feed and the streaming jobs reading it."""

    def __init__(self, tables: SalesTables, feed_path: str | None = None, root: str | None = None):
        self.t = tables
        self.spark = tables.spark
        self.feed_path = feed_path or tables.path("order_feed")
        self.root = (root or work_path(self.spark, "feeds", data_set_key(self._feed_version()))).rstrip("/")
        self.log_path = f"{self.root}/event_changes"

    def _feed_version(self) -> str:
        """The feed's path; for a feed in one file also its size and time, so that another file
        under the same name is read as a new feed."""
        files = (self.spark.read.format("binaryFile").load(self.feed_path)
                 .select("path", "length", "modificationTime").limit(2).collect())
        name = self.feed_path.rstrip("/").rsplit("/", 1)[-1]
        if len(files) == 1 and files[0]["path"].endswith(f"/{name}"):
            return f"{self.feed_path} {files[0]['length']} {files[0]['modificationTime']}"
        return self.feed_path

    # -- stage 1 ------------------------------------------------------------------------------
    def deduplicate(self) -> DataFrame:
        """Fold every event delivered so far into the event log; returns the events."""
        _empty_partition(self.spark, self.log_path, LOG_SCHEMA)
        _empty_partition(self.spark, f"{self.root}/progress", PROGRESS_SCHEMA)
        events = read_feed_stream(self.spark, self.feed_path).withColumn("_seen", F.current_timestamp())
        firsts = events.groupBy("event_id").agg(
            F.min_by(F.struct(*FEED_COLUMNS, "_seen"), "received_ts").alias("e"),
            F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_last_seen"),
            F.max(F.least("order_ts", "received_ts")).alias("event_time"))

        def write_changes(batch: DataFrame, batch_id: int) -> None:
            batch = batch.checkpoint()
            known = F.col("_first_seen") < F.col("_last_seen")
            changes = batch.where(~known).select("e.*").select(*FEED_COLUMNS, F.lit(1).alias("change"))
            earlier = batch.where(known & (F.col("e._seen") == F.col("_last_seen"))).select("e.*").select(*FEED_COLUMNS)
            if not earlier.isEmpty():
                changes = changes.unionByName(self._corrections(earlier, batch_id))
            changes.write.mode("overwrite").parquet(f"{self.log_path}/batch_id={batch_id}")
            batch.agg(F.max("event_time").alias("event_time")).write.mode("overwrite").parquet(
                f"{self.root}/progress/batch_id={batch_id}")

        query = (firsts.writeStream.outputMode("update").foreachBatch(write_changes)
                 .option("checkpointLocation", f"{self.root}/_checkpoints/event_changes")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return self.events()

    def _corrections(self, earlier: DataFrame, batch_id: int) -> DataFrame:
        """Log rows that put the copies in ``earlier`` in the place of those received after them."""
        log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).where(F.col("batch_id") < batch_id).drop("batch_id")
        old = in_force(log.join(earlier.select("event_id"), "event_id", "left_semi"), "event_id").alias("old")
        new = earlier.alias("new")
        both = old.join(new, "event_id").where("new.received_ts < old.received_ts")
        return (both.select("old.*", F.lit(-1).alias("change"))
                .unionByName(both.select("new.*", F.lit(1).alias("change"))))

    def events(self) -> DataFrame:
        """The deduplicated events so far (batch form)."""
        return in_force(self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).drop("batch_id"), "event_id")

    def is_written(self, path: str) -> bool:
        """Whether a whole table was stored at ``path``."""
        marker = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        return marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)

    def latest_event_time(self) -> dt.datetime | None:
        """Latest event time of all feed rows so far; a row received before its order time counts as of then."""
        return self.spark.read.schema(PROGRESS_SCHEMA).parquet(f"{self.root}/progress").agg(F.max("event_time")).first()[0]

    # -- stage 2 ------------------------------------------------------------------------------
    def follow(self, name: str, write: Callable[[DataFrame, int], None]) -> None:
        """Bring the log up to date and hand its new rows to ``write``, with the number of the batch.

        A batch that was stopped is handed over again with the same number and rows.
        """
        self.deduplicate()
        stream = self.spark.readStream.schema(LOG_SCHEMA).parquet(self.log_path).drop("batch_id")
        query = (stream.writeStream.foreachBatch(write)
                 .option("checkpointLocation", f"{self.root}/_checkpoints/{name}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def run_consumer(self, name: str, partial: Callable[[DataFrame], DataFrame],
                     schema: T.StructType) -> DataFrame:
        """Run one consumer over the log; returns all partial results written so far.

        ``partial`` maps a micro-batch of changes to its partial result (with ``schema``).
        """
        out = f"{self.root}/{name}"
        _empty_partition(self.spark, out, T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
        self.follow(name, lambda batch, batch_id: partial(batch).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}"))
        return self.spark.read.schema(schema).parquet(out).select(*schema.fieldNames())

    # -- shared event filters -----------------------------------------------------------------
    @staticmethod
    def placed(events: DataFrame) -> DataFrame:
        return events.filter((F.col("status") == "placed") & F.col("customer_id").isNotNull())

    def _prices(self) -> DataFrame:
        return broadcast_checked(self.t.product_dim.select("product_id", price_cents().alias("price_cents")),
                                 self.t.row_count("product_dim"))


def stream_feed_dedup(t: SalesTables, feed_path: str | None = None) -> DataFrame:
    """Every distinct event exactly once, as its earliest-received copy."""
    return FeedPipeline(t, feed_path).deduplicate().orderBy("event_id")


ORDER_LINE_CHANGES = T.StructType([*SCHEMAS["order_line"].fields, T.StructField("change", T.IntegerType())])


def stream_feed_to_order_lines(t: SalesTables, feed_path: str | None = None) -> DataFrame:
    """Placed events merged into an order-line table keyed by order_id (= event_id).

    Each batch appends its changes, and a line that was corrected replaces the earlier one."""
    pipe = FeedPipeline(t, feed_path)

    def to_lines(batch: DataFrame) -> DataFrame:
        return FeedPipeline.placed(batch).select(
            F.col("event_id").alias("order_id"), "customer_id", "product_id",
            utc_date("order_ts").alias("order_date"), "quantity", "change")

    return in_force(pipe.run_consumer("order_line_changes", to_lines, ORDER_LINE_CHANGES), "order_id").orderBy("order_id")


def stream_region_totals(t: SalesTables, feed_path: str | None = None) -> DataFrame:
    """Live events, units and sales per region from placed events.

    Events are summed per customer before they meet the customers, so a customer with very many
    events is one row there."""
    pipe = FeedPipeline(t, feed_path)
    places = broadcast_checked(customer_places(t, "region"), t.row_count("customer_dim"),
                               CUSTOMER_BROADCAST_ROWS)
    prices = pipe._prices()

    def partial(batch: DataFrame) -> DataFrame:
        by_customer = (FeedPipeline.placed(batch).join(prices, "product_id")
                       .groupBy("customer_id").agg(*_summed_changes()))
        return (by_customer.join(places, "customer_id").groupBy(F.col("region_name").alias("Region"))
                .agg(*[F.sum(name).alias(name) for name in SUMS]))

    parts = pipe.run_consumer("region_sums", partial, _sums_schema(T.StructField("Region", T.StringType())))
    return _merged(parts, "Region").orderBy("Region")


HOURLY_SCHEMA = T.StructType([T.StructField("window_start", T.TimestampType()), T.StructField("Events", T.LongType()),
                              T.StructField("Units", T.LongType()), T.StructField("Sales", T.DoubleType())])


def _hourly_sales(t: SalesTables, feed_path: str | None) -> tuple[DataFrame, DataFrame]:
    """Closed hours, each as it was when it closed, and hours that can still change.

    The watermark is one hour before the latest event time of all feed rows.  Events received more
    than an hour after they were placed do not count, so an hour is complete when the watermark reaches
    its end.  It is then appended to a table, once and for good: a rerun adds only hours that the table
    lacks."""
    pipe = FeedPipeline(t, feed_path)
    prices = pipe._prices()

    def partial(batch: DataFrame) -> DataFrame:
        on_time = FeedPipeline.placed(batch).filter(
            F.col("received_ts") <= F.col("order_ts") + F.expr(f"INTERVAL {LATE_AFTER}"))
        return (on_time.join(prices, "product_id", "left")
                .groupBy(utc_hour_start("order_ts").alias("window_start")).agg(*_summed_changes()))

    parts = pipe.run_consumer("hourly_sums", partial, _sums_schema(T.StructField("window_start", T.TimestampType())))
    closed_path = f"{pipe.root}/closed_hours"
    t.spark.createDataFrame([], HOURLY_SCHEMA).write.mode("ignore").parquet(closed_path)
    pending = _merged(parts.join(t.spark.read.schema(HOURLY_SCHEMA).parquet(closed_path), "window_start", "left_anti"), "window_start")
    watermark = F.lit(pipe.latest_event_time()) - F.expr(f"INTERVAL {LATE_AFTER}")
    complete = F.coalesce(F.col("window_start") + F.expr("INTERVAL 1 HOUR") <= watermark, F.lit(False))
    pending.where(complete).coalesce(1).write.mode("append").parquet(closed_path)
    return t.spark.read.schema(HOURLY_SCHEMA).parquet(closed_path), pending.where(~complete)


def stream_hourly_sales(t: SalesTables, feed_path: str | None = None) -> DataFrame:
    """Hourly event-time windows of placed events, excluding events received more than an
    hour after they were placed.  Unknown products count in Events and Units only.  Hours that
    can still change are shown as they stand."""
    closed, still_open = _hourly_sales(t, feed_path)
    return closed.unionByName(still_open).orderBy("window_start")


def stream_hourly_sales_final(t: SalesTables, feed_path: str | None = None) -> DataFrame:
    """The same windows for readers that cannot take updates: only hours that are closed for good."""
    return _hourly_sales(t, feed_path)[0].orderBy("window_start")


def stream_cancellation_rate(t: SalesTables, feed_path: str | None = None) -> DataFrame:
    """Daily share of distinct events that are cancellations (null customers included)."""
    pipe = FeedPipeline(t, feed_path)
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("events", T.LongType()),
                           T.StructField("cancelled", T.LongType())])

    def partial(batch: DataFrame) -> DataFrame:
        return batch.groupBy(utc_date("order_ts").alias("day")).agg(
            F.sum("change").alias("events"),
            F.sum(F.when(F.col("status") == "cancelled", F.col("change")).otherwise(0)).alias("cancelled"))

    parts = pipe.run_consumer("cancellation_sums", partial, schema)
    totals = parts.groupBy("day").agg(F.sum("events").alias("Events"),
                                      F.sum("cancelled").alias("Cancelled")).where("Events > 0")
    return (totals.withColumn("Rate", (F.col("Cancelled") / F.col("Events")).cast("double"))
            .orderBy("day"))


def stream_top_products_daily(t: SalesTables, feed_path: str | None = None, n: int = 3) -> DataFrame:
    """Top ``n`` products by units for each day of placed events, ties kept; unknown products
    are ranked too, with a null name."""
    pipe = FeedPipeline(t, feed_path)
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("product_id", T.LongType()),
                           T.StructField("events", T.LongType()), T.StructField("units", T.LongType())])

    def partial(batch: DataFrame) -> DataFrame:
        return FeedPipeline.placed(batch).groupBy(utc_date("order_ts").alias("day"), "product_id").agg(
            F.sum("change").alias("events"), F.sum(F.col("change") * F.col("quantity")).cast("bigint").alias("units"))

    parts = pipe.run_consumer("daily_product_sums", partial, schema)
    units = (parts.groupBy("day", "product_id").agg(F.sum("events").alias("_events"), F.sum("units").alias("Units"))
             .where("_events > 0").drop("_events"))
    w = Window.partitionBy("day").orderBy(F.col("Units").desc())
    names = broadcast_checked(t.product_dim.select("product_id", F.col("product_name").alias("ProductName")),
                              t.row_count("product_dim"))
    return (units.withColumn("Rank", F.rank().over(w).cast("bigint")).filter(F.col("Rank") <= n)
            .join(names, "product_id", "left")
            .select("day", "product_id", "ProductName", "Units", "Rank")
            .orderBy("day", "Rank", "product_id"))


def approx_feed_hourly_distinct_customers(t: SalesTables, feed_path: str | None = None) -> DataFrame:
    """Estimated distinct customers per UTC hour of placed events (late events count).

    Each micro-batch stores one HyperLogLog sketch per hour; the final state is the union of
    the sketches, so estimates merge across batches and restarts without double counting.  A
    sketch cannot forget: a copy that an earlier one replaces stays counted in its hour."""
    pipe = FeedPipeline(t, feed_path)
    schema = T.StructType([T.StructField("window_start", T.TimestampType()),
                           T.StructField("sketch", T.BinaryType())])

    def partial(batch: DataFrame) -> DataFrame:
        return FeedPipeline.placed(batch.where("change > 0")).groupBy(utc_hour_start("order_ts").alias("window_start")).agg(
            F.hll_sketch_agg("customer_id", 16).alias("sketch"))

    parts = pipe.run_consumer("hourly_customers", partial, schema)
    return (parts.groupBy("window_start")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("Customers"))
            .orderBy("window_start"))


CUBE_SCHEMA = T.StructType([*(T.StructField(key, T.LongType() if key == "Year" else T.StringType()) for key in CUBE_KEYS),
                            *(T.StructField(name, T.LongType()) for name in CUBE_SUMS)])


def stream_dashboard_cube(t: SalesTables, feed_path: str | None = None) -> DataFrame:
    """Sales by place, product and quarter over the stored order lines and all placed events.

    The stored order lines are summed up once, when the job first runs; after that each batch adds the sums
    of its own events.  The merged table is stored for readers and replaced as a whole."""
    pipe = FeedPipeline(t, feed_path)
    history = f"{pipe.root}/cube_history"
    if not pipe.is_written(history):
        write_table(sales_cube(t, t.order_line.withColumn("change", F.lit(1))), history)

    def partial(batch: DataFrame) -> DataFrame:
        return sales_cube(t, FeedPipeline.placed(batch).withColumn("order_date", utc_date("order_ts")))

    parts = pipe.run_consumer("cube_changes", partial, CUBE_SCHEMA)
    cube = merge_cubes(parts.unionByName(t.spark.read.schema(CUBE_SCHEMA).parquet(history)))
    write_table(cube.select(
        F.col("region_name").alias("Region"), F.col("country_name").alias("Country"), F.col("city").alias("City"),
        F.col("category_name").alias("ProductCategory"), F.col("product_name").alias("ProductName"), "Year", "Quarter",
        F.col("lines").alias("OrderLines"), F.col("units").alias("Units"),
        F.when(F.col("priced") > 0, cents_to_double("sales")).alias("Sales")), f"{pipe.root}/dashboard_cube")
    return read_written(t.spark, f"{pipe.root}/dashboard_cube")


GAP_SCHEMA = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("Events", T.LongType()),
                           T.StructField("MaxGapMinutes", T.DoubleType()), T.StructField("LastOrder", T.TimestampType()),
                           T.StructField("batch_id", T.LongType())])
TIMELINE_SCHEMA = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("order_ts", T.TimestampType()),
                                T.StructField("change", T.LongType()), T.StructField("batch_id", T.LongType()),
                                T.StructField("folder", T.IntegerType())])


def longest_gaps(times: DataFrame) -> DataFrame:
    """Events, longest gap in minutes and last order of each customer.

    ``times`` has signed counts (``change``) of events per ``customer_id`` and ``order_ts``.  Each hour of a
    customer is first summed up as its first and last order and its longest gap, and the hours are then
    joined up, so no task sorts all events of a customer with very many."""
    moments = (times.groupBy("customer_id", "order_ts").agg(F.sum("change").alias("n")).where("n > 0")
               .withColumn("at", F.unix_micros("order_ts")).withColumn("hour", utc_hour_start("order_ts")))
    in_hour = Window.partitionBy("customer_id", "hour").orderBy("at")
    same_time = F.when(F.col("n") > 1, F.lit(0))
    hours = (moments.withColumn("gap", F.greatest(F.col("at") - F.lag("at").over(in_hour), same_time))
             .groupBy("customer_id", "hour").agg(F.sum("n").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"),
                                                 F.max("gap").alias("gap")))
    by_hour = Window.partitionBy("customer_id").orderBy("hour")
    return (hours.withColumn("gap", F.greatest("gap", F.col("first") - F.lag("last").over(by_hour)))
            .groupBy("customer_id")
            .agg(F.sum("n").alias("Events"), (F.max("gap") / F.lit(60_000_000.0)).alias("MaxGapMinutes"),
                 F.timestamp_micros(F.max("last")).alias("LastOrder")))


def stream_longest_gap(t: SalesTables, feed_path: str | None = None) -> DataFrame:
    """Each customer's longest pause in minutes between consecutive placed events.

    Order times are stored in folders by customer.  A batch adds its own times, reads only the folders
    of its customers and renews only their results, so a late event finds its place between the others
    and customers without new events cost nothing."""
    pipe = FeedPipeline(t, feed_path)
    gaps, timeline = f"{pipe.root}/gaps", f"{pipe.root}/order_times"
    _empty_partition(t.spark, gaps, GAP_SCHEMA)

    def renew(batch: DataFrame, batch_id: int) -> None:
        own = f"{timeline}/batch_id={batch_id}"
        added = FeedPipeline.placed(batch).groupBy("customer_id", "order_ts").agg(F.sum("change").alias("change"))
        (added.withColumn("folder", F.pmod(F.xxhash64("customer_id"), F.lit(TIMELINE_FOLDERS)).cast("int"))
         .repartition("folder").write.mode("overwrite").partitionBy("folder").parquet(own))
        stored = t.spark.read.schema(TIMELINE_SCHEMA).parquet(timeline).where(F.col("batch_id") <= batch_id)
        new = stored.where(F.col("batch_id") == batch_id)
        folders = [row["folder"] for row in new.select("folder").distinct().collect()]
        customers = new.select("customer_id").distinct()
        times = stored.where(F.col("folder").isin(folders)).join(customers, "customer_id", "left_semi")
        # A customer whose only event was taken back keeps a row without events.
        renewed = customers.join(longest_gaps(times), "customer_id", "left")
        renewed.write.mode("overwrite").parquet(f"{gaps}/batch_id={batch_id}")

    pipe.follow("gaps", renew)
    latest = t.spark.read.schema(GAP_SCHEMA).parquet(gaps).groupBy("customer_id").agg(
        F.max_by(F.struct("Events", "MaxGapMinutes", "LastOrder"), "batch_id").alias("now"))
    return latest.select("customer_id", "now.*").filter(F.col("Events") >= 2).orderBy("customer_id")
