"""Session settings and the shared folder that jobs use for checkpoints and outputs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library relies on: adaptive execution (runtime partition
# coalescing and skew-join splitting) and UTC session time.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "basketry", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's recommended settings.

    ``checkpoint_dir`` is only applied when the cluster names none in ``spark.checkpoint.dir``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not _configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if named:
        spark.sparkContext.setCheckpointDir(named)
        return spark.sparkContext.getCheckpointDir()
    return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this Spark application.

    Jobs that cut lineage or keep streaming state write below it.  The folder comes from
    ``spark.checkpoint.dir`` (or an earlier ``setCheckpointDir``); a job fails clearly when the
    cluster names none, rather than falling back to a machine-local folder.
    """
    folder = _configured_checkpoint_dir(spark)
    if not folder:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder shared by the cluster")
    return folder.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path for stored tables and streaming state that later applications find again.

    It lies below ``spark.basketry.workDir``, or else ``spark.checkpoint.dir`` as the cluster names
    it.  Only a session with neither uses the folder of its own application.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.basketry.workDir", None) or conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return "/".join([root.rstrip("/"), "basketry", *parts])


def data_set_key(location: str) -> str:
    """A short name for a data set, which keeps its stored results apart from those of others."""
    return hashlib.sha1(location.encode()).hexdigest()[:12]


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A unique path below the application's checkpoint folder, for one-off intermediate tables."""
    return "/".join([checkpoint_root(spark), "basketry", *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}"])
