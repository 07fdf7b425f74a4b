from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from costline.llm import queries
from costline.llm.exact_dedup import drop_exact_duplicates, exact_duplicates, sha256_hex
from costline.llm.joins import HotKeys
from tests.comparison import assert_same_rows, run_reference_sql
from tests.llm.corpora import make_edge_case_rows, table, sort_rows

CASE_VARIANT_ROWS = [
    (20, "Hello World"),
    (22, "hELLO wORLD"),
    (21, "hello world"),
    (23, "hello  world"),
]
ACCENTED_ROWS = [(30, "École A"), (31, "école a"), (32, "École a")]
HOT_KEY_ROWS = [(100 + i, "the same page") for i in range(60)]


def colliding(content):
    return (F.length(content) % 2).cast("string")


@pytest.mark.parametrize("digest", [sha256_hex, colliding])
def test_groups_by_content_regardless_of_hash_collisions(spark, digest):
    rows = make_edge_case_rows() + CASE_VARIANT_ROWS + ACCENTED_ROWS + HOT_KEY_ROWS
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    expected = []
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        expected += [
            (doc_id, ids[0], len(ids), rank == 0) for rank, doc_id in enumerate(ids)
        ]

    actual = exact_duplicates(table(spark, rows), digest=digest)
    actual = actual.select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_deduplication_keeps_one_full_row_per_text(spark, no_broadcast):
    rows = [
        (1, "a"),
        (2, "A"),
        (2, "A"),
        (2, "b"),
        (None, "c"),
        (None, "c"),
        (3, None),
        (4, ""),
    ]
    documents = table(spark, rows)
    deduplicated_df = drop_exact_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert sort_rows(
        deduplicated_df.select("doc_id", "text", "kept").collect()
    ) == sort_rows(
        [
            (2, "A", "theirs"),
            (2, "b", "theirs"),
            (None, "c", "theirs"),
            (4, "", "theirs"),
        ]
    )


def test_join_salts_hot_keys(spark):
    df = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.greatest("id", F.lit(1499)).alias("key")
    )
    joined_df = HotKeys(df, "key").join(df, df.select("key").distinct())
    bucket_sizes = [
        row["count"] for row in joined_df.groupBy("key", "salt").count().collect()
    ]
    assert sum(bucket_sizes) == 3000
    assert max(bucket_sizes) < 500


def test_identical_rows_are_distributed_across_partitions(
    spark, no_broadcast, fixed_partitions
):
    duplicates_df = spark.range(4000).select(
        F.lit(7).alias("doc_id"), F.lit("one page").alias("text")
    )
    actual = (
        exact_duplicates(duplicates_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sum(row.kept for row in actual) == 1
    assert {(row.keep_id, row.group_size) for row in actual} == {(7, 4000)}
    assert max(Counter(row.task for row in actual).values()) < 2500


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_reference_sql(
        queries.get_sql_definition("exact_duplicates"), data_dir
    )
    assert_same_rows(queries.exact_duplicates(spark, data_dir), expected)
