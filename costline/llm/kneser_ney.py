"""A sharded word trigram model with interpolated modified Kneser-Ney smoothing.

Counts are stored in Spark as blocks (see :mod:`costline.llm.tallies`). A trigram ``u v w`` is
sharded by its context, and bigrams starting with ``v`` are replicated to every shard that holds a
context ending in ``v``. A single shard can therefore compute ``P(w | u v)`` given the unigram
probability of ``w``, which is broadcast for frequent words and sharded for all others.

Words and n-grams are identified by 64-bit hashes. An n-gram matrix has one row per word
position, in the order ``v, u, w``.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costline.llm.arrays import (
    split_batches_by_bytes,
    to_bytes_and_offsets,
    sliding_uint64,
    expand_ranges,
    lengths_to_offsets,
    fibonacci_hash_bucket,
    run_starts,
    splitmix64,
    find_word_bounds,
)
from costline.llm.corpus import select_texts
from costline.llm.tallies import (
    BLOCK_SCHEMA,
    dealt,
    coalesce_counts,
    sum_by_shard,
    sum_count_vectors,
    sum_stream_by_key,
    iter_decoded_blocks,
)
from costline.workspace import releasing_shuffles, spool

WORD_BITS = 21
VOCABULARY = 2**WORD_BITS

# Texts are processed in batches that fit the CPU cache, then shuffled in larger batches.
TEXT_BYTES_PER_BATCH = 2**18
WORDS_PER_SHUFFLE_BATCH = 2**19

_BOUNDARY_TOKEN = 0
_UNKNOWN_TOKEN = 0
_SLOT_MASK = VOCABULARY - 1
_SLOTS_PER_SHARD = 2**13
_SHARD_RANGE = (8, 2**20)
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


def hash_words(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit word hashes with a boundary token after each text, and tokens per text.

    Words are split on ASCII whitespace and keep their case and punctuation.
    """
    data, offsets = to_bytes_and_offsets(strings)
    starts, ends, counts = find_word_bounds(data, offsets)
    byte_windows = sliding_uint64(data)

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        return splitmix64(
            (byte_windows[positions] << excess_bits) + remaining.view(np.uint64)
        )

    hashes = hash_chunks(starts, ends - starts)
    long_words = np.flatnonzero(ends - starts > 8)
    extra_chunks = (ends[long_words] - starts[long_words] - 1) // 8
    word_indices = np.repeat(long_words, extra_chunks)
    positions = starts[word_indices] + 8 * expand_ranges(
        np.ones_like(extra_chunks), extra_chunks
    )
    np.add.at(
        hashes, word_indices, hash_chunks(positions, ends[word_indices] - positions)
    )
    return (
        np.insert(hashes.view(np.int64), np.cumsum(counts), _BOUNDARY_TOKEN),
        counts + 1,
    )


def select_texts_with_words(documents: DataFrame) -> DataFrame:
    """Return the rows of :func:`~costline.llm.corpus.select_texts` with at least one word."""
    return select_texts(documents).filter(F.col("text").rlike(r"\S"))


def drop_first_word(trigrams: np.ndarray) -> np.ndarray:
    """Return the bigram ``v w`` of each trigram ``u v w``."""
    return trigrams[::2]


def ngram_keys(ngrams: np.ndarray) -> np.ndarray:
    """Return a 64-bit key per n-gram. If all its words have compact IDs, it concatenates them."""
    keys = np.zeros(ngrams.shape[1], np.int64)
    for words in ngrams:
        keys = keys << WORD_BITS | words & _SLOT_MASK
    return keys ^ _hash_high_bits(ngrams >> WORD_BITS)


def pack_ngram_counts(ngrams: np.ndarray, *values: np.ndarray) -> np.ndarray:
    """Pack n-grams into a count matrix: keys, each word's high bits (mostly 0), then values."""
    return np.vstack([ngram_keys(ngrams), ngrams >> WORD_BITS, *values])


def unpacked(count_matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`pack_ngram_counts` for a matrix with one row of values."""
    high_bits = count_matrix[1:-1]
    low_bits = count_matrix[0] ^ _hash_high_bits(high_bits)
    ngrams = high_bits << WORD_BITS
    for i, words in enumerate(ngrams[::-1]):
        words |= low_bits >> i * WORD_BITS & _SLOT_MASK
    return ngrams, count_matrix[-1]


def is_rare(words: np.ndarray) -> np.ndarray:
    """Return a mask of words with no compact ID, which are not in the broadcast unigrams."""
    return words >> WORD_BITS != 0


@dataclass(frozen=True)
class ModelLayout:
    """The word ID encoding and context sharding scheme of a model.

    The low bits of a word's hash select a slot, and one frequent word per slot gets a compact ID,
    which compresses well. ``word_masks`` holds the XOR mask that maps that word's hash to its ID.
    Other words in the slot keep 64 bits, so the encoding never merges two words. Each of them
    sets two bits in the slot's Bloom filter, ``sieve``. A word whose bits are not both set does
    not occur in the training texts. The model cannot distinguish such out-of-vocabulary words,
    so they share a reserved compact ID.

    ``spread`` gives, for each of the most frequent slots, the number of shards that the contexts
    ending in that slot are distributed over. Its last entry applies to all remaining slots.
    """

    word_masks: Broadcast
    sieve: Broadcast
    spread: np.ndarray
    shards: int

    def trigrams(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the trigram ending at each word or end boundary, and the count per text."""
        hashes, counts = hash_words(strings)
        hashes = np.concatenate([[_BOUNDARY_TOKEN] * 2, hashes])
        words = hashes ^ self.word_masks.value[hashes & _SLOT_MASK]
        rare_indices = np.flatnonzero(is_rare(words))
        unset_bits = (
            _bloom_filter_bits(hashes[rare_indices])
            & ~self.sieve.value[hashes[rare_indices] & _SLOT_MASK]
        )
        words[rare_indices[unset_bits != 0]] = _UNKNOWN_TOKEN
        trigrams = np.stack([words[1:-1], words[:-2], words[2:]])
        trigrams[1, lengths_to_offsets(counts)[:-1]] = words[0]
        return trigrams, counts

    def home_of(self, words: np.ndarray) -> np.ndarray:
        """Return each word's home shard, which holds its unigram and is its first context shard."""
        return fibonacci_hash_bucket(words, self.shards)

    def spread_of(self, words: np.ndarray) -> np.ndarray:
        """Return the number of consecutive shards that hold the contexts ending in each word."""
        return self.spread.take(words & _SLOT_MASK, mode="clip")

    def shard_of(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the shard that holds each trigram's context."""
        offsets = fibonacci_hash_bucket(trigrams[1], self.spread_of(trigrams[0]))
        shards = self.home_of(trigrams[0]) + offsets
        return shards - self.shards * (shards >= self.shards)


@dataclass(frozen=True)
class UnigramSmoothing:
    """Unigram smoothing parameters for all shards. ``floor`` is an unseen word's probability."""

    discounts: np.ndarray
    total: int
    floor: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities from continuation counts (distinct preceding words)."""
        discounted_probs = (counts - self.discounts.take(counts, mode="clip")) / max(
            self.total, 1
        )
        return (discounted_probs + self.floor).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Materialised ``counts`` (``order``, ``shard``, ``block``) and fixed-size model parameters.

    ``discounts`` maps each order to the discounts for counts of 0, 1, 2, and 3 or more.
    ``unigram_probabilities`` covers the words with compact IDs.
    """

    layout: ModelLayout
    counts: DataFrame
    discounts: dict[int, np.ndarray]
    unigram_probabilities: Broadcast
    unigram_smoothing: UnigramSmoothing


def train_language_model(
    trusted_documents: DataFrame, words_per_shard: int = 2**20
) -> LanguageModel:
    """Train on every trigram in the trusted documents. An empty corpus gives a uniform model."""
    spark = trusted_documents.sparkSession
    texts = select_texts_with_words(trusted_documents).select("text")
    layout = _build_layout(texts, words_per_shard)

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches_by_bytes(batches, TEXT_BYTES_PER_BATCH)
        trigram_batches = coalesce_counts(
            (layout.trigrams(chunk["text"])[0] for chunk in chunks),
            WORDS_PER_SHUFFLE_BATCH,
        )
        for trigrams, counts in map(_count_unique_ngrams, trigram_batches):
            yield dealt(pack_ngram_counts(trigrams, counts), layout.shard_of(trigrams))

    def count_continuations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for ngrams, _ in map(unpacked, iter_decoded_blocks(batches)):
            ngrams, counts = _count_unique_ngrams(
                drop_first_word(ngrams) if len(ngrams) == 3 else ngrams[1:]
            )
            yield dealt(pack_ngram_counts(ngrams, counts), layout.home_of(ngrams[0]))

    def replicate_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for count_matrix in iter_decoded_blocks(batches):
            (words, _), _ = unpacked(count_matrix)
            home_shards = layout.home_of(words)
            spread = layout.spread_of(words)
            for offset in range(spread.max()):
                active = spread > offset
                count_matrix = count_matrix[:, active]
                home_shards = home_shards[active]
                spread = spread[active]
                yield dealt(count_matrix, (home_shards + offset) % layout.shards)

    def count_frequent_words(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        counts_by_id = np.zeros(VOCABULARY, np.int64)
        for (words,), counts in map(unpacked, iter_decoded_blocks(batches)):
            counts_by_id[words[~is_rare(words)]] = counts[~is_rare(words)]
        yield counts_by_id

    with releasing_shuffles(spark):
        blocks_by_order = {
            3: spool(
                sum_by_shard(texts.mapInArrow(count_trigrams, BLOCK_SCHEMA), key_rows=4)
            )
        }
        for order in (2, 1):
            continuations = blocks_by_order[order + 1].mapInArrow(
                count_continuations, BLOCK_SCHEMA
            )
            blocks_by_order[order] = spool(
                sum_by_shard(continuations, key_rows=order + 1)
            )
        frequent_counts = sum_count_vectors(
            blocks_by_order[1], VOCABULARY, count_frequent_words
        )
        histograms = {
            order: _counts_of_counts(blocks)
            for order, blocks in blocks_by_order.items()
        }
    discounts = {
        order: estimate_discounts(histogram) for order, histogram in histograms.items()
    }
    total = int(histograms[2].sum())
    total_discount = histograms[1] @ discounts[1].take(
        np.arange(len(histograms[1])), mode="clip"
    )
    vocabulary_size = max(VOCABULARY, histograms[1].sum() + 1)
    floor = (total_discount / total if total else 1) / vocabulary_size
    smoothing = UnigramSmoothing(discounts[1], total, floor)
    counts = (
        blocks_by_order[3]
        .withColumn("order", F.lit(3))
        .union(
            blocks_by_order[2]
            .mapInArrow(replicate_bigrams, BLOCK_SCHEMA)
            .withColumn("order", F.lit(2))
        )
        .union(blocks_by_order[1].withColumn("order", F.lit(1)))
    )
    unigram_probs = spark.sparkContext.broadcast(
        smoothing.probabilities(frequent_counts)
    )
    return LanguageModel(layout, counts, discounts, unigram_probs, smoothing)


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate Chen and Goodman's discounts, or use fixed ones if the counts are too sparse."""
    k = np.arange(1, 4)
    n = counts_of_counts.astype(float)
    if not n[1:5].all():
        return np.array(_FALLBACK_DISCOUNTS)
    discounts = k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
    return (
        np.append(0.0, discounts)
        if (discounts > 0).all()
        else np.array(_FALLBACK_DISCOUNTS)
    )


class SmoothedCounts:
    """Smoothed counts for one order in a shard. An n-gram is a context plus the predicted word."""

    def __init__(self, count_matrix: np.ndarray, discounts: np.ndarray):
        ngrams, counts = unpacked(count_matrix)
        ngram_discounts = discounts.take(counts, mode="clip")
        self._keys = count_matrix[0].copy()
        self._contexts, context_indices = np.unique(
            ngram_keys(ngrams[:-1]), return_inverse=True
        )
        totals = np.bincount(context_indices, counts)
        self._own_share = (counts - ngram_discounts) / totals[context_indices]
        self._share_left = np.bincount(context_indices, ngram_discounts) / totals

    def shares(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's discounted probability and its context's backoff weight."""
        backoff_weights = lookup_sorted(
            self._contexts, self._share_left, ngram_keys(ngrams[:-1]), 1.0
        )
        return (
            lookup_sorted(self._keys, self._own_share, ngram_keys(ngrams), 0.0),
            backoff_weights,
        )


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray, keys: np.ndarray, default: float
) -> np.ndarray:
    """Look up each key's value by binary search in ``sorted_keys``, using ``default`` if absent."""
    if not len(sorted_keys):
        return np.full(len(keys), default)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, values[indices], default)


def _hash_high_bits(high_bits: np.ndarray) -> np.ndarray:
    """Hash each matrix column. An all-zero column hashes to 0."""
    hashes = np.zeros(high_bits.shape[1], np.int64)
    rare_indices = np.flatnonzero(high_bits.any(axis=0))
    for bits in high_bits[:, rare_indices]:
        hashes[rare_indices] = splitmix64(hashes[rare_indices] + bits).view(np.int64)
    return hashes


def _count_unique_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams, sorted by key, and their counts."""
    keys = ngram_keys(ngrams)
    sort_order = np.argsort(keys)
    starts = run_starts(keys[sort_order])
    return ngrams.take(sort_order[starts], axis=1), np.diff(starts, append=len(keys))


def _bloom_filter_bits(hashes: np.ndarray) -> np.ndarray:
    return (1 << (hashes >> 32 & 31) | 1 << (hashes >> 40 & 31)).astype(np.int32)


def _top_word_per_slot(count_matrix: np.ndarray) -> list[np.ndarray]:
    """Return each slot's most frequent word hash, total count and Bloom filter of other words."""
    hashes, counts = count_matrix[
        :, np.lexsort((-count_matrix[1], count_matrix[0] & _SLOT_MASK))
    ]
    starts = run_starts(hashes & _SLOT_MASK)
    bits = _bloom_filter_bits(hashes)
    bits[starts] = 0
    return [
        hashes[starts],
        np.add.reduceat(counts, starts),
        np.bitwise_or.reduceat(bits, starts),
    ]


def _build_layout(texts: DataFrame, words_per_shard: int) -> ModelLayout:
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches_by_bytes(batches, TEXT_BYTES_PER_BATCH)
        hash_batches = coalesce_counts(
            (hash_words(chunk["text"])[0] for chunk in chunks), WORDS_PER_SHUFFLE_BATCH
        )
        partial_counts = (
            np.stack(np.unique(hashes, return_counts=True)) for hashes in hash_batches
        )
        for count_matrix in sum_stream_by_key(partial_counts, max_keys=2**20):
            yield dealt(
                count_matrix, (count_matrix[0] & _SLOT_MASK) // _SLOTS_PER_SHARD
            )

    def select_top_words(_: int, count_matrix: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            _top_word_per_slot(count_matrix), names=["word", "count", "sieve"]
        )

    word_counts = texts.mapInArrow(count_words, BLOCK_SCHEMA)
    top_words = sum_by_shard(
        word_counts, select_top_words, "word long, count long, sieve int"
    ).toArrow()
    hashes = top_words["word"].to_numpy()
    masks, frequencies = np.zeros((2, VOCABULARY), np.int64)
    masks[:] = np.arange(VOCABULARY)
    masks[hashes & _SLOT_MASK] = hashes
    frequencies[hashes & _SLOT_MASK] = top_words["count"].to_numpy()
    bloom_filter = np.zeros(VOCABULARY, np.int32)
    bloom_filter[hashes & _SLOT_MASK] = top_words["sieve"].to_numpy()
    # Move the least frequent slot to the front and reserve its compact ID for unseen words.
    slots_by_frequency = np.roll(np.argsort(-frequencies, kind="stable"), 1)
    evicted_slot = slots_by_frequency[:1]
    bloom_filter[evicted_slot] |= _bloom_filter_bits(masks[evicted_slot])
    masks[evicted_slot] = evicted_slot | ~_SLOT_MASK
    masks[slots_by_frequency] ^= np.arange(VOCABULARY)
    total = max(1, frequencies.sum())
    num_shards = int(np.clip(math.ceil(total / words_per_shard), *_SHARD_RANGE))
    # To limit skew, no word's contexts should fill more than a quarter of a shard.
    spread = np.ceil(
        frequencies[slots_by_frequency[: 4 * num_shards]] * (4 * num_shards / total)
    )
    spread = np.clip(spread, 1, num_shards).astype(np.int64)
    spread[_UNKNOWN_TOKEN] = num_shards
    sc = texts.sparkSession.sparkContext
    return ModelLayout(
        sc.broadcast(masks), sc.broadcast(bloom_filter), spread, num_shards
    )


def _counts_of_counts(blocks: DataFrame) -> np.ndarray:
    def compute_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            np.bincount(np.minimum(count_matrix[-1], 5), minlength=6)
            for count_matrix in iter_decoded_blocks(batches)
        )

    return sum_count_vectors(blocks, 6, compute_histograms)
