"""Spark session configuration tuned for this library's jobs.

Results do not depend on these settings: every job also runs in a caller-provided session.
"""

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, and a listing's 27 fields generate large methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Each batch of response bodies must fit in memory.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Some streams keep every request ID in state, which is too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of each column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_LISTING_TASKS_PER_CORE = 4
# Jobs may share a session across threads; the last context manager to exit restores the original value.
_previous_settings: dict[tuple[SparkSession, str], list[str]] = {}
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, the value passed to ``spark-submit`` applies.

    ``settings`` override :data:`SETTINGS`, which in turn override the cluster configuration.
    """
    builder = SparkSession.builder.appName("tablon").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark setting for the actions inside the block. The setting must not affect results."""
    with _settings_lock:
        _previous_settings.setdefault((spark, name), []).append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(name, _previous_settings[spark, name].pop())
            if not _previous_settings[spark, name]:
                del _previous_settings[spark, name]


def bulk_file_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to a few tasks per core, instead of one per path, for readers created in the block."""
    num_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return setting(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        str(num_tasks),
    )
