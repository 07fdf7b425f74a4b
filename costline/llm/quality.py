"""Quality filtering by perplexity under a language model trained on trusted text."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costline.llm.joins import broadcast_if_small
from costline.llm.kneser_ney import LanguageModel
from costline.llm.perplexity import compute_perplexity
from costline.workspace import spool

# Log perplexities are quantized to integer levels so quantiles can be found by radix selection.
_LEVELS_PER_NAT = 2**14
_RADIX_SHIFTS = (14, 7, 0)


def select_trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Select documents with a row in ``labels`` that has ``quality`` 1 and is not marked toxic."""
    trusted_labels = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    trusted_ids = broadcast_if_small(trusted_labels.select("doc_id"))
    return documents.select("doc_id", "text").join(trusted_ids, "doc_id", "left_semi")


def classify_quality(
    documents: DataFrame, model: LanguageModel, keep_quantile: float = 0.9
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``perplexity``, ``threshold`` and a ``kept`` flag for each row.

    Perplexity varies by language, so each language has its own threshold: the lowest perplexity
    that at least ``keep_quantile`` of its documents do not exceed. Documents at the threshold are
    kept. A null ``lang`` is treated as a separate language, and duplicate rows are each counted.
    Texts with no words have null perplexity and are not kept. Texts in the model's training set
    get unusually low perplexity.

    Perplexities are quantized with a relative error below 0.01%, and the quantile is exact over
    the quantized values.
    """
    scored_df = spool(
        compute_perplexity(
            documents, model, F.col("lang").cast("string").alias("lang")
        ).select(
            "doc_id",
            F.struct("lang").alias("language"),
            F.rint(F.log("perplexity") * _LEVELS_PER_NAT).cast("long").alias("level"),
        )
    )
    thresholds = _compute_quantile_levels(
        scored_df.dropna(subset="level"), keep_quantile
    )
    return scored_df.join(thresholds, "language", "left").select(
        "doc_id",
        "language.lang",
        F.exp(F.col("level") / _LEVELS_PER_NAT).alias("perplexity"),
        F.exp(F.col("prefix") / _LEVELS_PER_NAT).alias("threshold"),
        F.coalesce(F.col("level") <= F.col("prefix"), F.lit(False)).alias("kept"),
    )


def _compute_quantile_levels(scored_df: DataFrame, quantile: float) -> DataFrame:
    """Find each language's level at ``quantile`` by radix selection and return it as ``prefix``.

    Each step buckets the documents that match the current prefix by their next few bits, then
    selects the bucket containing the target ``rank``. This aggregates to a few dozen rows per
    language, regardless of its document count.
    """
    exact_quantile = Decimal(str(quantile))
    language_window = Window.partitionBy("language")
    preceding_count = F.sum("count").over(language_window.orderBy("prefix")) - F.col(
        "count"
    )
    initial_rank = F.greatest(
        F.ceil(F.sum("count").over(language_window) * exact_quantile), F.lit(1)
    )
    candidates = scored_df.withColumn("rank", F.lit(None).cast("long"))
    for shift in _RADIX_SHIFTS:
        prefix = F.shiftright("level", shift)
        bucket_counts = candidates.groupBy(
            "language", "rank", prefix.alias("prefix")
        ).count()
        ranked_buckets = bucket_counts.withColumn(
            "rank", F.coalesce("rank", initial_rank) - preceding_count
        )
        selected_buckets = broadcast_if_small(
            ranked_buckets.filter(F.col("rank").between(1, F.col("count"))).drop(
                "count"
            ),
            F.octet_length("language.lang"),
        )
        candidates = scored_df.join(selected_buckets, "language").filter(
            prefix == F.col("prefix")
        )
    return selected_buckets
