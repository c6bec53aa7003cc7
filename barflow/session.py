"""Spark session setup and the shared work folder used by jobs that write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every session of this library should carry: UTC wall clock, AQE
#: (runtime coalescing and skew-join splitting), Arrow for pandas batches and
#: streaming state on disk, as a stream keeps the id of every version it has seen.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "barflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``master`` is left to the launcher when not given, so the same code runs
    under ``spark-submit`` on a cluster and under ``local[*]`` in tests.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    It must be a folder every executor can reach (HDFS, S3, ...). Without the
    setting, the SQL warehouse, which a cluster shares as well, holds the folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/intermediate"


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder below the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/barflow/{name}-{uuid.uuid4().hex[:12]}"
