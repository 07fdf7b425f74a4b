"""Predefined corpus queries that run each operator on a data directory with production settings."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costline.llm import (
    decontamination,
    exact_dedup,
    kneser_ney,
    language_id,
    packing,
    quality,
    sharding,
    simhash,
    substring_dedup,
    token_matrices,
)
from costline.llm.corpus import read_table
from costline.llm.tokens import Vocabulary
from costline.workspace import run_folder

NUM_SHARDS = 40
RECORD_HEADER_BYTES = 16


def get_sql_definition(query_name: str) -> str | None:
    """Return the DuckDB statement equivalent to the named query function, or None if absent."""
    path = Path(__file__).with_name(f"{query_name}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None


def load_training_vocabulary() -> Vocabulary:
    """Load the byte-level vocabulary from ``TOKENIZER_DIR``, with end-of-document id 2."""
    return Vocabulary.load("byte_bpe_50k.json", end_id=2)


def build_packing_plan_with_checksums(documents: DataFrame) -> DataFrame:
    """Assign pieces to sequences, replacing token ids with a checksum for a loader to verify."""
    pieces = packing.tokenize_into_pieces(documents, load_training_vocabulary())
    return packing.assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and which document in it is kept."""
    return exact_dedup.exact_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def packed_token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as packed training sequences and read it back."""
    sequences = token_matrices.pack_token_matrices(
        _read_documents(spark, data_dir), load_training_vocabulary()
    )
    return token_matrices.write_token_matrices(
        sequences, run_folder(spark, "token-matrices")
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    return sharding.assign_shards(
        _read_documents(spark, data_dir),
        NUM_SHARDS,
        (F.octet_length("text").cast("long") + RECORD_HEADER_BYTES).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("doc_id"), NUM_SHARDS + 1).alias("grown_shard"),
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset assigned to each piece of each document."""
    return build_packing_plan_with_checksums(_read_documents(spark, data_dir))


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings and return removal counts and a digest of the rest."""
    removed_bytes = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return substring_dedup.remove_duplicate_substrings(
        _read_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on all trusted documents and return each document's perplexity and kept flag."""
    documents = _read_documents(spark, data_dir)
    trusted_df = quality.select_trusted_documents(
        documents, read_table(spark, data_dir, "labels")
    )
    return quality.classify_quality(
        documents, kneser_ney.train_language_model(trusted_df)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using filters trained on three quarters of the corpus."""
    documents = _read_documents(spark, data_dir)
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    ).eqNullSafe(2)
    filters = language_id.train_language_filters(documents.filter(~is_held_out))
    return language_id.identify_languages(documents, filters).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items and list the matching items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    ).drop("text_hash")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate component."""
    components = simhash.find_near_duplicates(_read_documents(spark, data_dir))
    hex_fingerprint = F.format_string("%016x", "fingerprint").alias("fingerprint")
    return components.select("doc_id", hex_fingerprint, "component_id", "kept")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
