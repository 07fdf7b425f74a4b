"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from costline.errors import MissingInputError


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def child(directory: str, name: str) -> str:
    """Join an entry name to a directory path, which may be a URL."""
    return f"{directory.rstrip('/')}/{name}"


def require_path(spark: SparkSession, path: str) -> str:
    """Return the path, or raise :class:`MissingInputError` if nothing matches it."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.globStatus(hadoop_path):
        raise MissingInputError(f"input not found: {path}")
    return path


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small file via a temporary file, so readers see no partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file to a path that does not exist yet."""
    fs, source_path = resolve_hadoop_path(spark, source)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        fs, source_path, *resolve_hadoop_path(spark, target), False, False, fs.getConf()
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file within its file system, overwriting the target if it exists."""
    fs, source_path = resolve_hadoop_path(spark, source)
    _, target_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(source_path, target_path, options)
    elif not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")
