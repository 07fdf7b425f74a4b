"""Language identification with bit-sliced Bloom filters over byte n-grams."""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costline.llm.arrays import (
    count_set_bits,
    split_batches_by_bytes,
    to_bytes_and_offsets,
    sliding_uint64,
    lengths_to_offsets,
    splitmix64,
)
from costline.llm.corpus import filter_documents, select_texts
from costline.llm.tallies import sum_stream_by_key
from costline.session import sending_small_batches
from costline.workspace import spool

UNDETERMINED_LANGUAGE = "und"
MAX_LANGUAGES = 256
MIN_SCORE = 0.25

_NGRAM_BITS = 48
_CHUNK_BYTES = 2**18
_SPACE = ord(" ")
_LETTER_TRANSLATION_TABLE = np.array(
    [
        byte if byte >= 0x80 or chr(byte) in ascii_lowercase else _SPACE
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageFilterRules:
    """Bloom filter parameters and the thresholds for assigning n-grams to a language.

    In a large corpus, quotations and mislabelled rows make every n-gram appear in every language.
    An n-gram is therefore added to a language's filter only if its relative frequency is at least
    ``min_rate`` and at least ``min_share`` times its highest relative frequency in any language.
    ``min_rate`` also bounds each filter's load factor.
    """

    orders: tuple[int, ...] = (3, 5)
    address_bits: int = 21
    probes: int = 3
    min_rate: float = 1e-6
    min_share: float = 0.2

    def __post_init__(self) -> None:
        if (
            not 0 < max(self.orders) <= _NGRAM_BITS // 8
            or self.address_bits * self.probes > 64
        ):
            raise ValueError(
                "n-grams take 1 to 6 bytes, and all probes together at most 64 bits"
            )

    def addresses(self, ngrams: np.ndarray) -> list[np.ndarray]:
        """Return the cell index of each n-gram, as one array per probe."""
        hashes = splitmix64(ngrams).view(np.int64)
        mask = 2**self.address_bits - 1
        return [
            (hashes >> probe * self.address_bits) & mask for probe in range(self.probes)
        ]


@dataclass(frozen=True)
class LanguageFilters:
    """One Bloom filter per language, bit-sliced so that each cell holds one bit per language.

    ``cells`` has one row per group of eight languages. Languages are ordered most common first.
    """

    languages: tuple[str, ...]
    cells: np.ndarray
    rules: LanguageFilterRules

    def false_positive_rates(self) -> np.ndarray:
        """Return the false positive rate of each language's Bloom filter."""
        language_bits = range(len(self.languages))
        load_factors = [
            np.mean(self.cells[bit // 8] >> bit % 8 & 1) for bit in language_bits
        ]
        return np.array(load_factors) ** self.rules.probes


def train_language_filters(
    labelled_df: DataFrame, rules: LanguageFilterRules = LanguageFilterRules()
) -> LanguageFilters:
    """Train on all rows with a non-null ``lang``, collecting only the fixed-size filters."""
    training_df = select_texts(
        labelled_df, F.col("lang").cast("string").alias("lang")
    ).dropna(subset="lang")
    language_counts = (
        training_df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    )
    with sending_small_batches(labelled_df.sparkSession):
        languages = tuple(
            row.lang for row in language_counts.limit(MAX_LANGUAGES + 1).collect()
        )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_chunk_counts() -> Iterator[np.ndarray]:
            for batch in split_batches_by_bytes(batches, 4 * _CHUNK_BYTES):
                language_ids = (
                    pc.index_in(batch["lang"], pa.array(languages))
                    .to_numpy()
                    .astype(np.int64)
                )
                for row_indices, ngrams in _iter_ngrams(
                    batch["text"], rules.orders, 4 * _CHUNK_BYTES
                ):
                    yield np.stack(
                        np.unique(
                            language_ids[row_indices] << _NGRAM_BITS | ngrams,
                            return_counts=True,
                        )
                    )

        for keys, counts in sum_stream_by_key(iter_chunk_counts(), max_keys=2**20):
            yield pa.record_batch(
                {
                    "language": keys >> _NGRAM_BITS,
                    "gram": keys % 2**_NGRAM_BITS,
                    "count": counts,
                }
            )

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(shape, np.uint8)
        for batch in batches:
            language_ids = batch["language"].to_numpy()
            bit_masks = (1 << language_ids % 8).astype(np.uint8)
            for address in rules.addresses(batch["gram"].to_numpy()):
                np.bitwise_or.at(cells, (language_ids // 8, address), bit_masks)
        words = cells.reshape(-1).view(np.int64)
        yield pa.record_batch(
            {"word": np.flatnonzero(words), "bits": words[words != 0]}
        )

    shape = (-(-len(languages) // 8), 2**rules.address_bits)
    ngram_counts = (
        training_df.select("lang", F.make_valid_utf8("text").alias("text"))
        .mapInArrow(count_ngrams, "language long, gram long, count long")
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
    )
    with sending_small_batches(labelled_df.sparkSession):
        ngram_counts = spool(ngram_counts)
    filter_words = (
        _select_characteristic_ngrams(ngram_counts, rules)
        .mapInArrow(build_partial_filters, "word long, bits long")
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
        .toArrow()
    )
    cells = np.zeros(shape, np.uint8)
    cells.reshape(-1).view(np.int64)[filter_words["word"].to_numpy()] = filter_words[
        "bits"
    ].to_numpy()
    return LanguageFilters(languages, cells, rules)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Predict the language of each row from its full text.

    Returns ``doc_id``, ``text_hash``, ``lang_pred`` and ``score``. The score is the fraction of
    the text's n-grams found in the language's filter, corrected for false positives. Ties go to
    the more common language. Texts with no letters are labelled ``und`` with a score of 0, as are
    all texts if the filters contain no languages.
    """
    predict = _make_predictor(documents.sparkSession, filters)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, scores = predict(batch["text"])
            keys = batch.select(["doc_id", "text_hash"])
            yield keys.append_column("lang_pred", languages).append_column(
                "score", scores
            )

    return (
        select_texts(documents)
        .withColumn("text", F.make_valid_utf8("text"))
        .mapInArrow(
            predict_batches,
            "doc_id long, text_hash long, lang_pred string, score double",
        )
    )


def calibrate_min_scores(
    held_out: DataFrame,
    filters: LanguageFilters,
    margin: float = 0.25,
    min_documents: int = 1000,
) -> dict[str, float]:
    """Calibrate a minimum score for each language predicted in a clean held-out set.

    The threshold is ``1 - margin`` times the lowest score across all languages, and at least
    ``MIN_SCORE``. Clean texts that score low, such as short ones that quote a key, are rare and
    occur in any language. A sample smaller than ``min_documents`` is likely to miss them, so it
    yields an empty dict.
    """
    with sending_small_batches(held_out.sparkSession):
        language_stats = (
            identify_languages(held_out, filters)
            .filter(F.col("lang_pred") != UNDETERMINED_LANGUAGE)
            .groupBy("lang_pred")
            .agg(F.min("score").alias("lowest"), F.count("*").alias("documents"))
            .collect()
        )
    if sum(row.documents for row in language_stats) < max(min_documents, 1):
        return {}
    min_score = max(MIN_SCORE, (1 - margin) * min(row.lowest for row in language_stats))
    return {row.lang_pred: min_score for row in language_stats}


def drop_unidentified(
    documents: DataFrame,
    filters: LanguageFilters,
    min_score: float = MIN_SCORE,
    by_language: Mapping[str, float] | None = None,
) -> DataFrame:
    """Keep documents whose predicted language scores at least ``min_score``, with all columns.

    ``by_language`` overrides the threshold per language; see :func:`calibrate_min_scores`.
    Texts are scored eagerly by :func:`identify_languages`, so full rows are never buffered while
    waiting for Python. Documents are shuffled only if there are too many rejected keys to
    broadcast.
    """
    languages = sorted({*filters.languages, UNDETERMINED_LANGUAGE})
    thresholds = [
        float((by_language or {}).get(language, min_score)) for language in languages
    ]
    threshold = F.map_from_arrays(F.lit(languages), F.lit(thresholds))[
        F.col("lang_pred")
    ]
    is_identified = (F.col("lang_pred") != UNDETERMINED_LANGUAGE) & (
        F.col("score") >= threshold
    )
    with sending_small_batches(documents.sparkSession):
        return filter_documents(
            documents, identify_languages(documents, filters), is_identified
        )


def _make_predictor(
    spark: SparkSession, filters: LanguageFilters
) -> Callable[[pa.Array], tuple[pa.Array, pa.Array]]:
    """Build an executor-side function that returns each text's predicted language and score."""
    labels = pa.array([*filters.languages, UNDETERMINED_LANGUAGE])
    rules = filters.rules
    fp_rates = filters.false_positive_rates()
    broadcast_cells = spark.sparkContext.broadcast(filters.cells)

    def predict(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        scores = np.zeros((len(texts), len(labels)))
        offset = 0
        for batch in split_batches_by_bytes(
            [pa.record_batch({"text": texts})], _CHUNK_BYTES
        ):
            hit_rates = _compute_hit_rates(batch["text"], broadcast_cells.value, rules)[
                :, : len(fp_rates)
            ]
            corrected_rates = (hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9)
            scores[offset : offset + len(batch), :-1] = np.clip(corrected_rates, 0, 1)
            offset += len(batch)
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        label_ids = np.where(has_letter, scores.argmax(axis=1), len(labels) - 1)
        return labels.take(label_ids), pa.array(
            scores[np.arange(len(texts)), label_ids]
        )

    return predict


def _select_characteristic_ngrams(
    ngram_counts: DataFrame, rules: LanguageFilterRules
) -> DataFrame:
    """Select the ``language`` and ``gram`` pairs to add to the filters from materialized counts."""
    totals = ngram_counts.groupBy("language").agg(F.sum("count").alias("total"))
    rate = F.col("count") / F.col("total")
    return (
        ngram_counts.join(F.broadcast(totals), "language")
        .filter(rate >= rules.min_rate)
        .withColumn("highest", F.max(rate).over(Window.partitionBy("gram")))
        .filter(rate >= rules.min_share * F.col("highest"))
        .select("language", "gram")
    )


def _compute_hit_rates(
    texts: pa.Array, cells: np.ndarray, rules: LanguageFilterRules
) -> np.ndarray:
    """Return the fraction of each text's n-grams that match each language's filter."""
    hits = np.zeros((len(texts), len(cells), 8))
    totals = np.zeros(len(texts))
    for row_indices, ngrams in _iter_ngrams(texts, rules.orders, 2 * _CHUNK_BYTES):
        addresses = rules.addresses(ngrams)
        totals += np.bincount(row_indices, minlength=len(texts))
        for group, group_cells in enumerate(cells):
            masks = np.bitwise_and.reduce(
                [group_cells[address] for address in addresses]
            )
            hits[:, group] += count_set_bits(row_indices, masks, len(texts))
    return hits.reshape(len(texts), -1) / np.maximum(totals, 1)[:, None]


def _iter_ngrams(
    texts: pa.Array, orders: tuple[int, ...], chunk_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of row indices and byte n-grams.

    Texts are first normalized to lowercase words with a single space on either side.
    """
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts).cast(pa.string()), "", " "
    )
    data, offsets = to_bytes_and_offsets(padded)
    data = _LETTER_TRANSLATION_TABLE[data]
    keep_mask = data != _SPACE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[offsets[:-1]] = True
    offsets = lengths_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )
    windows = sliding_uint64(data[keep_mask])
    for start in range(0, offsets[-1], chunk_bytes):
        end = min(start + chunk_bytes, offsets[-1])
        row_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.clip(offsets, start, end))
        )
        remaining_bytes = offsets[1:][row_indices] - np.arange(start, end)
        chunk = windows[start:end].astype(np.int64)
        for order in orders:
            in_bounds = remaining_bytes >= order
            yield row_indices[in_bounds], chunk[in_bounds] & 256**order - 1
