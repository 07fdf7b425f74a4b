"""Exact deduplication with salted aggregation to handle skew, using only DataFrame operations."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costline.llm.corpus import filter_documents, select_texts
from costline.llm.joins import HotKeys
from costline.workspace import releasing_shuffles, spool


def fold_ascii_case(text: Column) -> Column:
    """Lower-case only A to Z. Pure ASCII text uses ``lower``, which is much faster."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def sha256_hex(content: Column) -> Column:
    """Return the SHA-256 digest of a text's UTF-8 bytes as lower-case hexadecimal."""
    return F.sha2(content, 256)


def exact_duplicates(
    documents: DataFrame,
    normalise: Callable[[Column], Column] = fold_ascii_case,
    digest: Callable[[Column], Column] = sha256_hex,
) -> DataFrame:
    """Group documents by normalised text and mark the largest ID in each group as kept.

    Returns ``doc_id``, ``text_hash``, ``digest``, ``keep_id``, ``group_size`` and ``kept`` for
    every row. Texts are compared in full, so a digest collision never merges two groups. Null
    and empty texts form one group. Duplicate rows are each counted, null IDs rank lowest, and
    exactly one row per group is ``kept``. A large group is distributed across tasks even if all
    its rows share an ID.
    """
    contents = (
        select_texts(documents)
        .select("doc_id", "text_hash", normalise(F.col("text")).alias("content"))
        .withColumn("digest", digest(F.col("content")))
    )
    with releasing_shuffles(documents.sparkSession):
        members = _add_row_ids(contents.drop("content"))
        hot_keys = HotKeys(members, "digest")
        salted_groups = _deduplicate_by_salt(hot_keys.with_salt_count(contents))
        # A digest with a single salt is already fully deduplicated, so avoid reshuffling its text.
        pruned_groups = salted_groups.withColumn(
            "content", F.when(F.col("salts") > 1, F.col("content"))
        )
        groups = spool(_merge_salted_groups(pruned_groups).drop("content"))

    collisions = (
        groups.groupBy("digest").agg(F.sum("distinct_texts").alias("n")).filter("n > 1")
    )
    extra_keys = [] if collisions.isEmpty() else ["content"]
    if extra_keys:
        members = _add_row_ids(contents)
        groups = _merge_salted_groups(salted_groups)

    group_keys = ["digest", *extra_keys]
    max_row = F.max(F.struct("doc_id", "text_hash", "row"))
    kept_rows = members.groupBy(*group_keys).agg(max_row["row"].alias("keep_row"))
    joined = hot_keys.join(
        members, groups.join(kept_rows, group_keys), *extra_keys, dealt_by="row"
    )
    is_kept = F.col("row") == F.col("keep_row")
    return joined.select(
        "doc_id", "text_hash", "digest", "keep_id", "group_size", is_kept.alias("kept")
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Keep one row per :func:`exact_duplicates` group, preserving all input columns."""
    return filter_documents(documents, exact_duplicates(documents), F.col("kept"))


def _add_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row`` ID and materialise the result so task retries cannot change it."""
    return spool(df.withColumn("row", F.monotonically_increasing_id()))


def _deduplicate_by_salt(contents: DataFrame) -> DataFrame:
    """Deduplicate within each partition, then across the partitions that share a salt.

    The salt comes from the partition ID, so partial aggregation before the shuffle
    leaves one copy of each text per partition.
    """
    salt = (F.spark_partition_id() % F.col("salts")).alias("salt")
    return contents.groupBy("digest", "salts", salt, "content").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )


def _merge_salted_groups(salted_groups: DataFrame) -> DataFrame:
    """Merge salted groups into one row per digest and content.

    Rows whose ``content`` was set to null are already known to represent distinct texts.
    """
    return salted_groups.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.greatest(F.count_if(F.col("content").isNull()), F.lit(1)).alias(
            "distinct_texts"
        ),
    )
