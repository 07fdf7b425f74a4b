"""Compute document perplexity by joining trigrams against a sharded language model."""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costline.llm.arrays import (
    split_batches_by_bytes,
    hash_bucket,
    lengths_to_offsets,
    fibonacci_hash_bucket,
)
from costline.llm.corpus import select_texts
from costline.llm.joins import broadcast_if_small
from costline.llm.kneser_ney import (
    TEXT_BYTES_PER_BATCH,
    WORDS_PER_SHUFFLE_BATCH,
    LanguageModel,
    ModelLayout,
    SmoothedCounts,
    is_rare,
    ngram_keys,
    lookup_sorted,
    select_texts_with_words,
    drop_first_word,
)
from costline.llm.tallies import (
    BLOCK_SCHEMA,
    dealt,
    decode_block,
    coalesce_counts,
    iter_block_rows,
    sum_by_key,
    sum_count_vectors,
    sum_stream_by_key,
)
from costline.workspace import releasing_shuffles, spool

# Log probabilities are summed as fixed-point integers, so the result is independent of order.
_UNITS_PER_NAT = 2**16
_QUESTIONS, _COSTS = 0, -1
_LOOKUPS_PER_BATCH = 2**18


def compute_perplexity(
    documents: DataFrame,
    model: LanguageModel,
    *extra_columns: Column,
    passes: int = 3,
    words_per_task: int = 2**22,
) -> DataFrame:
    """Return ``doc_id``, ``extra_columns`` and the full-text ``perplexity`` for each row.

    Perplexity is null for texts with no words. Rows that share an id are scored as one document,
    and rows with a null id are scored separately.

    A shard that receives more than ``words_per_task`` lookups is replicated across several tasks.
    The join is split into ``passes`` passes over subsets of the shards. Each pass rescans the
    corpus but needs only a fraction of the shuffle disk space.
    """
    spark = documents.sparkSession
    doc_key = F.coalesce("doc_id", "text_hash").alias("owner")
    texts = select_texts_with_words(documents).select(doc_key, "text")
    with releasing_shuffles(spark):
        replica_offsets = _plan_shard_replicas(texts, model.layout, words_per_task)
        counts = _replicate_shards(model.counts, replica_offsets)
        loss_dfs = []
        for pass_index in range(passes):
            requests = _build_lookup_requests(
                texts, model.layout, replica_offsets, pass_index, passes
            )
            pass_counts = counts.filter(
                (F.col("order") > 1) & (F.col("shard") % passes == pass_index)
            )
            responses = _process_lookup_requests(
                pass_counts.unionByName(requests), model, replica_offsets
            )
            loss_dfs.append(
                spool(
                    _compute_log_losses(
                        counts.filter("order = 1").unionByName(responses), model
                    )
                )
            )

    mean_log_loss = F.sum("cost") / F.sum("words") / _UNITS_PER_NAT
    losses_by_doc = reduce(DataFrame.union, loss_dfs).groupBy("owner")
    return (
        select_texts(documents, *extra_columns)
        .select("*", doc_key)
        .drop("text", "text_hash")
        .join(
            losses_by_doc.agg(F.exp(mean_log_loss).alias("perplexity")), "owner", "left"
        )
        .drop("owner")
    )


def _plan_shard_replicas(
    texts: DataFrame, layout: ModelLayout, words_per_task: int
) -> np.ndarray:
    """Allocate replicas by lookup count. Return each shard's first replica id, then the total."""

    def iter_lookup_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in split_batches_by_bytes(batches, TEXT_BYTES_PER_BATCH):
            trigrams, _ = layout.trigrams(batch["text"])
            yield layout.shard_of(trigrams)
            yield layout.home_of(trigrams[2][is_rare(trigrams[2])])

    def count_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for shards in coalesce_counts(iter_lookup_shards(batches), layout.shards):
            yield np.bincount(shards, minlength=layout.shards)

    lookup_counts = sum_count_vectors(
        texts.select("text"), layout.shards, count_lookups
    )
    return lengths_to_offsets(np.maximum(-(-lookup_counts // words_per_task), 1))


def _replicate_shards(counts: DataFrame, replica_offsets: np.ndarray) -> DataFrame:
    """Emit each block once per replica of its shard, with the replica id as its ``shard``."""
    ranges = {
        "shard": np.arange(len(replica_offsets) - 1),
        "first": replica_offsets[:-1],
        "last": replica_offsets[1:] - 1,
    }
    ranges = broadcast_if_small(counts.sparkSession.createDataFrame(pa.table(ranges)))
    replica_id = F.explode(F.sequence("first", "last"))
    return counts.join(ranges, "shard").select(
        replica_id.alias("shard"), "order", "block"
    )


def _assign_replica(
    doc_keys: np.ndarray, shards: np.ndarray, replica_offsets: np.ndarray
) -> np.ndarray:
    first_replica = replica_offsets[shards]
    return first_replica + fibonacci_hash_bucket(
        doc_keys, replica_offsets[1:][shards] - first_replica
    )


def _build_lookup_requests(
    texts: DataFrame,
    layout: ModelLayout,
    replica_offsets: np.ndarray,
    pass_index: int,
    passes: int,
) -> DataFrame:
    """Build blocks of document keys and trigrams, in text order, for the replicas in one pass."""
    in_pass = np.arange(replica_offsets[-1]) % passes == pass_index

    def route_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in split_batches_by_bytes(batches, TEXT_BYTES_PER_BATCH):
            trigrams, counts = layout.trigrams(batch["text"])
            doc_keys = np.repeat(batch["owner"].to_numpy(), counts)
            replica_ids = _assign_replica(
                doc_keys, layout.shard_of(trigrams), replica_offsets
            )
            selected = np.flatnonzero(in_pass[replica_ids])
            yield np.vstack(
                [
                    replica_ids[selected],
                    doc_keys[selected],
                    trigrams.take(selected, axis=1),
                ]
            )

    def encode_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for requests in coalesce_counts(
            route_trigrams(batches), WORDS_PER_SHUFFLE_BATCH
        ):
            # One rare word would widen a whole block's encoding, so those requests go in separate blocks.
            has_rare_word = is_rare(np.bitwise_or.reduce(requests[2:]))
            blocks = dealt(requests[1:], 2 * requests[0] + has_rare_word)
            yield blocks.set_column(
                0, "shard", pa.array(blocks["shard"].to_numpy() // 2)
            )

    return texts.mapInArrow(encode_requests, BLOCK_SCHEMA).withColumn(
        "order", F.lit(_QUESTIONS)
    )


def _process_lookup_requests(
    blocks: DataFrame, model: LanguageModel, replica_offsets: np.ndarray
) -> DataFrame:
    """Resolve lookup requests into blocks of per-document log loss and word counts.

    Each task loads a shard and streams its requests. A request for a rare word is forwarded to
    the shard that holds its unigram, along with the two interpolation terms from the higher orders.
    """
    layout = model.layout
    discounts = model.discounts
    unigrams = model.unigram_probabilities

    def with_order(batch: pa.RecordBatch, order: int) -> pa.RecordBatch:
        return batch.append_column(
            "order", pa.array(np.full(len(batch), order, np.int32))
        )

    def resolve_requests(
        tables: dict[int, SmoothedCounts], requests: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        doc_keys, trigrams = requests[0], requests[1:]
        partial_probs, backoff = _interpolation_terms(tables, trigrams)
        words = trigrams[2]
        rare_mask = is_rare(trigrams[2])
        probs = (
            partial_probs[~rare_mask]
            + backoff[~rare_mask] * unigrams.value[words[~rare_mask]]
        )
        losses = sum_by_key(_log_loss_counts(doc_keys[~rare_mask], probs))
        yield with_order(
            dealt(losses, hash_bucket(losses[0], int(replica_offsets[-1]))), _COSTS
        )
        forwarded = np.stack(
            [
                row[rare_mask].view(np.int64)
                for row in (words, doc_keys, partial_probs, backoff)
            ]
        )
        replica_ids = _assign_replica(
            doc_keys[rare_mask], layout.home_of(words[rare_mask]), replica_offsets
        )
        yield with_order(dealt(forwarded, replica_ids), _QUESTIONS)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        empty_tables = {
            n: SmoothedCounts(np.empty((n + 2, 0), np.int64), discounts[n])
            for n in (2, 3)
        }
        for _, shard_rows in groupby(iter_block_rows(batches), itemgetter(0)):
            tables = dict(empty_tables)
            for order, order_rows in groupby(shard_rows, itemgetter(1)):
                decoded_blocks = (decode_block(block) for _, _, block in order_rows)
                if order != _QUESTIONS:
                    (counts,) = sum_stream_by_key(decoded_blocks, key_rows=order + 1)
                    tables[order] = SmoothedCounts(counts, discounts[order])
                    continue
                for requests in coalesce_counts(decoded_blocks, _LOOKUPS_PER_BATCH):
                    yield from resolve_requests(tables, requests)

    return _partition_by_shard(blocks).mapInArrow(
        process_partition, f"{BLOCK_SCHEMA}, order int"
    )


def _interpolation_terms(
    tables: dict[int, SmoothedCounts], trigrams: np.ndarray
) -> np.ndarray:
    """Return each trigram's probability mass from orders 2 and 3, and its unigram backoff weight."""
    # Look up keys in sorted order for better CPU cache locality.
    sort_order = np.argsort(ngram_keys(trigrams))
    sorted_trigrams = trigrams.take(sort_order, axis=1)
    probs, backoff = tables[3].shares(sorted_trigrams)
    bigram_probs, bigram_backoff = tables[2].shares(drop_first_word(sorted_trigrams))
    terms = np.empty((2, len(sort_order)))
    terms[0][sort_order], terms[1][sort_order] = (
        probs + backoff * bigram_probs,
        backoff * bigram_backoff,
    )
    return terms


def _compute_log_losses(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    """Resolve the remaining unigram lookups and sum ``cost`` and ``words`` by ``owner`` per shard."""
    smoothing = model.unigram_smoothing

    def iter_losses(shard_rows: Iterator[tuple]) -> Iterator[np.ndarray]:
        unigrams = np.empty((3, 0), np.int64)
        for _, order, block in shard_rows:
            decoded = decode_block(block)
            if order == _COSTS:
                yield decoded
            elif order == _QUESTIONS:
                partial_probs, backoff = decoded[2:].view(np.float64)
                counts = lookup_sorted(
                    unigrams[0], unigrams[-1], ngram_keys(decoded[:1]), 0
                )
                yield _log_loss_counts(
                    decoded[1],
                    partial_probs + backoff * smoothing.probabilities(counts),
                )
            else:
                unigrams = decoded

    def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, shard_rows in groupby(iter_block_rows(batches), itemgetter(0)):
            for totals in sum_stream_by_key(iter_losses(shard_rows), max_keys=2**20):
                yield pa.record_batch(list(totals), names=["owner", "cost", "words"])

    return _partition_by_shard(blocks).mapInArrow(
        sum_losses, "owner long, cost long, words long"
    )


def _partition_by_shard(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("shard").sortWithinPartitions("shard", F.desc("order"))


def _log_loss_counts(doc_keys: np.ndarray, probs: np.ndarray) -> np.ndarray:
    losses = np.rint(-np.log(probs) * _UNITS_PER_NAT).astype(np.int64)
    return np.stack([doc_keys, losses, np.ones_like(losses)])
