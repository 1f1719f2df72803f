"""Spark session configuration tuned for these jobs, and execution helpers that work with any session."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

K = TypeVar("K")
V = TypeVar("V")

# These affect only performance and scalability. Results do not depend on them or on the session time zone.
SETTINGS = {
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 encoding has no statistics, which prevents timestamp filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Without a watermark, streaming state is never evicted. RocksDB stores it on disk and checkpoints only changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# In local mode, listing files on the driver is cheaper than a job, and small inputs should still use every core.
LOCAL_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.files.openCostInBytes": "1m",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned Spark session whose time zone defaults to UTC."""
    builder = (
        SparkSession.builder.appName("waybill")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.session.timeZone", "UTC")
        # A refresh runs more distinct query plans than fit in the default codegen cache.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(overrides or {}))
    )
    spark = apply_default_settings(
        (builder.master(master) if master else builder).getOrCreate()
    )
    if is_local(spark):
        apply_default_settings(
            spark,
            LOCAL_SETTINGS
            | {
                "spark.sql.shuffle.partitions": str(
                    spark.sparkContext.defaultParallelism
                )
            },
        )
    return spark


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str] = SETTINGS
) -> SparkSession:
    """Apply ``settings`` as defaults, without overriding values already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode (a single process)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, actions: Mapping[K, Callable[[], V]]
) -> dict[K, V]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    All actions finish before the first error is raised, so no write is left running after a job fails.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action)
            )
            for key, action in actions.items()
        }
    return {key: future.result() for key, future in futures.items()}
