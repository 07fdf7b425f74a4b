"""Join helpers for size-checked broadcasts, Bloom filter prefiltering and hot-key salting."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costline.session import get_shuffle_partitions
from costline.workspace import spool

BROADCAST_LIMIT_CONFIG_KEY = "spark.costline.maxBroadcastBytes"

_DEFAULT_BROADCAST_LIMIT_BYTES = 64 * 2**20
_NARROW_ROW_BYTES = 80
_BLOOM_FILTER_WORDS = 2**20


def broadcast_if_small(
    rows: DataFrame, payload_bytes: Column | None = None
) -> DataFrame:
    """Materialise ``rows`` and add a broadcast hint if their size is within the limit.

    Larger tables fall back to a shuffle join. ``payload_bytes`` is the per-row size of any
    variable-width columns.
    """
    materialised = spool(rows)
    payload = F.lit(0) if payload_bytes is None else F.coalesce(payload_bytes, F.lit(0))
    size_bytes = (
        materialised.agg(F.sum(payload.cast("long") + _NARROW_ROW_BYTES)).first()[0]
        or 0
    )
    limit = int(
        rows.sparkSession.conf.get(
            BROADCAST_LIMIT_CONFIG_KEY, str(_DEFAULT_BROADCAST_LIMIT_BYTES)
        )
    )
    return F.broadcast(materialised) if size_bytes <= limit else materialised


def bloom_prefilter(rows: DataFrame, lookup: DataFrame, hashed_key: str) -> DataFrame:
    """Keep the rows whose 64-bit hash key may be in ``lookup``, without shuffling ``rows``.

    Uses a blocked Bloom filter of bounded size, so a few false positives remain. Apply it before
    joining to a table that is too large to broadcast, to avoid shuffling most unmatched rows.
    """
    word_index = F.col(hashed_key).bitwiseAND(_BLOOM_FILTER_WORDS - 1)
    bit_exprs = [
        f"shiftleft(1L, int(shiftright({hashed_key}, {n}) & 63))" for n in (32, 40, 48)
    ]
    bits = F.expr(" | ".join(bit_exprs))
    bloom_filter = lookup.groupBy(word_index.alias("word")).agg(
        F.bit_or(bits).alias("bits")
    )
    might_contain = (word_index == F.col("word")) & (
        bits.bitwiseAND(F.bitwise_not("bits")) == 0
    )
    return rows.join(F.broadcast(bloom_filter), might_contain).drop("word", "bits")


class HotKeys:
    """Detect and salt keys of a materialised table with more rows than a mean shuffle partition.

    There are fewer hot keys than partitions, so they are always safe to broadcast.
    """

    def __init__(self, rows: DataFrame, key: str):
        rows_per_partition = max(
            1, math.ceil(rows.count() / get_shuffle_partitions(rows.sparkSession))
        )
        salt_counts = rows.groupBy(key).agg(
            F.ceil(F.count("*") / rows_per_partition).alias("salts")
        )
        self._key = key
        self._salts = F.broadcast(spool(salt_counts.filter(F.col("salts") > 1)))

    def with_salt_count(self, rows: DataFrame) -> DataFrame:
        """Add ``salts``, the number of salt buckets for the row's key (1 unless the key is hot)."""
        return rows.join(self._salts, self._key, "left").fillna({"salts": 1})

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        *extra_keys: str,
        dealt_by: str = "doc_id",
    ) -> DataFrame:
        """Join ``rows`` to ``lookup``, salting hot keys with a hash of the ``dealt_by`` column."""
        salted = self.with_salt_count(rows).withColumn(
            "salt", F.pmod(F.xxhash64(dealt_by), "salts")
        )
        replicated = self.with_salt_count(lookup).withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
        )
        return salted.drop("salts").join(
            replicated.drop("salts"), [self._key, "salt", *extra_keys]
        )
