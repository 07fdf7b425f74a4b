"""Pipeline that turns raw documents into a sequence packing plan for training.

Applies language filtering, exact deduplication, near-deduplication and benchmark decontamination,
then tokenizes the remaining documents and packs them into sequences. Every stage except the last
returns a subset of its input rows unchanged, with all their columns, and accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from costline.llm.corpus import read_table
from costline.llm.decontamination import drop_contaminated
from costline.llm.exact_dedup import drop_exact_duplicates
from costline.llm.joins import broadcast_if_small
from costline.llm.language_id import (
    calibrate_min_scores,
    drop_unidentified,
    train_language_filters,
)
from costline.llm.quality import select_trusted_documents
from costline.llm.queries import build_packing_plan_with_checksums
from costline.llm.simhash import drop_near_duplicates
from costline.sources.files import child, exists
from costline.workspace import releasing_shuffles, spool


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that match a known language, training on all rows that have a ``lang``.

    Texts that are null, empty or have no letters are dropped. Duplicate rows get the same result.
    Score thresholds are calibrated on the documents trusted by the ``labels`` table, if it exists.
    """
    min_scores = _calibrate_language_thresholds(spark, docs, sf_dir)
    return drop_unidentified(docs, train_language_filters(docs), by_language=min_scores)


def _calibrate_language_thresholds(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> dict[str, float]:
    """Calibrate per-language minimum scores on trusted documents held out from training."""
    if not exists(spark, child(sf_dir, "labels.parquet")):
        return {}
    held_out = select_trusted_documents(docs, read_table(spark, sf_dir, "labels"))
    held_out_ids = broadcast_if_small(held_out.select("doc_id"))
    if held_out_ids.isEmpty():
        return {}
    filters = train_language_filters(docs.join(held_out_ids, "doc_id", "left_anti"))
    return calibrate_min_scores(held_out, filters)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the data directory's ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every document to a sequence of at most 1,024 tokens."""
    return build_packing_plan_with_checksums(docs)


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the data directory's ``documents`` table.

    Each stage's output is materialized as Parquet in shared storage and read back, so losing
    an executor recomputes at most the current stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = spool(stage(spark, docs, sf_dir))
    return docs
