"""SparkSession creation and configuration helpers."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_MIN_SCAN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_BYTES = 2**20

_RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A micro-batch needs more generated classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also accepts your own."""
    builder = SparkSession.builder.appName("costline")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**_RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def spreading_scans(spark: SparkSession, min_partitions: int) -> Iterator[None]:
    """Temporarily split file scans into roughly ``min_partitions`` partitions or more."""
    current_min = int(
        spark.conf.get(_MIN_SCAN_PARTITIONS_SETTING, None)
        or spark.sparkContext.defaultParallelism
    )
    with _override_conf(
        spark, _MIN_SCAN_PARTITIONS_SETTING, max(min_partitions, current_min)
    ):
        yield


@contextmanager
def sending_small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python workers to about one megabyte.

    With large text values, a default batch holds tens of megabytes. It is copied several times
    off-heap, and both the executor and its Python workers retain that memory afterwards.
    """
    with _override_conf(spark, _ARROW_BATCH_SETTING, _SMALL_BATCH_BYTES):
        yield


@contextmanager
def _override_conf(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)
