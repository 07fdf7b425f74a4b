import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from costline.llm import queries
from costline.llm.corpus import read_table
from costline.llm.sharding import assign_shards, jump_hash, write_shards
from tests.llm.corpora import make_edge_case_rows, table, sort_rows


def reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(1)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    shard_counts = [1, 2, 40, 1000, 2**31 - 1]
    hashed_df = spark.createDataFrame([(key,) for key in keys], "key long").select(
        "key", *[jump_hash(F.col("key"), count) for count in shard_counts]
    )
    for key, *shards in hashed_df.collect():
        assert shards == [reference_jump_hash(key, count) for count in shard_counts]


def test_jump_hash_rejects_zero_shards(spark):
    with pytest.raises(ValueError):
        jump_hash(F.lit(1), 0)


def test_adding_a_shard_moves_a_proportional_share_of_rows(spark, data_dir):
    rows = queries.shard_assignment(spark, data_dir).collect()
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert {(row.doc_id, row.size, row.text_crc32) for row in rows} == {
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
    assert {row.shard for row in rows} == set(range(40))
    target_shards = [row.grown_shard for row in rows if row.grown_shard != row.shard]
    assert set(target_shards) == {40}
    assert len(target_shards) == pytest.approx(len(rows) / 41, rel=0.5)
    assert_contiguous_slots(rows)


def test_edge_case_rows_get_slots_independent_of_input_order(spark):
    rows = make_edge_case_rows() + [(100 + i, "text") for i in range(200)]
    assignments = assign_shards(table(spark, rows), 3).collect()
    assert sort_rows([row.doc_id] for row in assignments) == sort_rows(
        row[:1] for row in rows
    )
    assert_contiguous_slots(assignments)
    assert sort_rows(
        assign_shards(table(spark, rows[::-1], 1), 3).collect()
    ) == sort_rows(assignments)


def test_null_id_rows_are_distributed_across_partitions(spark, fixed_partitions):
    null_id_df = spark.range(4000).selectExpr(
        "bigint(NULL) AS doc_id", "string(id) AS text"
    )
    assignments = (
        assign_shards(null_id_df, 2)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len(assignments) == 4000
    assert_contiguous_slots(assignments)
    assert max(Counter(row.task for row in assignments).values()) < 2000


def test_written_shards_contain_assigned_rows(spark, tmp_path):
    documents = table(spark, make_edge_case_rows())
    write_shards(documents, str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "text", "shard"
    )
    assigned_df = assign_shards(documents, 4, F.col("text")).select(
        "doc_id", "text", "shard"
    )
    assert sort_rows(written_df.fillna({"text": ""}).collect()) == sort_rows(
        assigned_df.collect()
    )
