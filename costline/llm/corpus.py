"""Helpers for reading a corpus and filtering its rows by an operator's per-document results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costline.llm.joins import broadcast_if_small
from costline.sources.files import child


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from a data directory."""
    return spark.read.parquet(child(data_dir, f"{name}.parquet"))


def select_texts(documents: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and a non-null ``text``, followed by any extra columns.

    The hash is only used to distinguish rows with a null or duplicate id.
    """
    text = F.col("text").cast("string")
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        F.coalesce(text, F.lit("")).alias("text"),
        *extra_columns,
    )


def row_key() -> Column:
    """Build the null-safe join key ``row_key`` for rows from :func:`select_texts`."""
    return F.struct("doc_id", "text_hash").alias("row_key")


def filter_documents(
    documents: DataFrame, results: DataFrame, keep_condition: Column
) -> DataFrame:
    """Return the documents whose result satisfies ``keep_condition``, with all their columns.

    ``results`` has ``doc_id`` and ``text_hash`` for each document. Rows with the same id and text
    are indistinguishable, so if only some of them pass, they are deduplicated to a single row.
    """
    affected_keys = broadcast_if_small(
        results.groupBy(row_key())
        .agg(
            F.bool_or(keep_condition).alias("some_kept"),
            F.bool_and(keep_condition).alias("all_kept"),
        )
        .filter(~F.col("all_kept"))
    )
    join_key = F.struct(
        documents["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(documents["text"].cast("string")).alias("text_hash"),
    )
    unaffected_docs = documents.join(
        affected_keys, join_key == affected_keys["row_key"], "left_anti"
    )
    dedup_keys = affected_keys.filter("some_kept")
    if dedup_keys.isEmpty():
        return unaffected_docs
    duplicate_docs = documents.join(
        dedup_keys, join_key == dedup_keys["row_key"], "left_semi"
    )
    return unaffected_docs.union(duplicate_docs.dropDuplicates(["doc_id", "text"]))
