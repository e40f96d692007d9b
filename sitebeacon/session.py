"""Spark session setup and recommended settings for these jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loops and micro-batches rerun plans that generate more classes than Spark's default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# The streaming jobs accept arbitrarily late data, so their state outgrows the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # RocksDB would otherwise preallocate megabytes of disk for every state partition, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even when that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    **ROCKSDB_STATE_SETTINGS,
}


def build_session(
    app_name: str = "sitebeacon", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session. `overrides` and the cluster configuration take precedence over the recommended settings."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(overrides or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for name, value in RECOMMENDED_SETTINGS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark


def clone_session(spark: SparkSession, values: Mapping[str, str]) -> SparkSession:
    """Create a session on the same cluster with the current settings of `spark`, overridden by `values`."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Spark rejects changes to cluster-level settings, which both sessions share anyway.
        with suppress(AnalysisException):
            session.conf.set(name, value)
    for name, value in values.items():
        session.conf.set(name, value)
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def run_concurrently(spark: SparkSession, actions: Sequence[Callable]) -> list:
    """Run actions concurrently and return their results, so small Spark jobs use cores that large ones leave idle.

    If any action fails, the first error is raised after all have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
