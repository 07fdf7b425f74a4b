"""Helpers for the shared directory that stores checkpoints and the output of ad hoc runs."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from costline.session import is_local_mode
from costline.sources.files import child, resolve_hadoop_path

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_materialized_paths: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("spooled")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                f"set {_CHECKPOINT_DIR_SETTING} to a folder the cluster shares"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="costline-"))
    return configured_dir or sc.getCheckpointDir()


def run_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return child(get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def spool(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``df`` as a temporary Parquet table and read it back.

    This costs more to write than :func:`materialize`, but later reads benefit from column
    pruning, and Spark has accurate size statistics when choosing a join strategy. The table is
    deleted when the application exits, or earlier by :func:`discarding_spools`.
    ``compression`` overrides the session's Parquet codec.
    """
    spark = df.sparkSession
    path = run_folder(spark, "spool")
    df.write.parquet(path, compression=compression)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    _materialized_paths.get([]).append((spark, path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def discarding_spools() -> Iterator[None]:
    """On exit, delete only the temporary tables that :func:`spool` created within this context.

    Intended for a job or micro-batch that writes its results and returns no DataFrame that
    still depends on those tables. Can also be used as a decorator.
    """
    token = _materialized_paths.set([])
    try:
        yield
    finally:
        created_paths = _materialized_paths.get()
        _materialized_paths.reset(token)
        for spark, path in created_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files when it ends, not at garbage collection.

    A job with several materialized steps then needs only enough local disk for its largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
