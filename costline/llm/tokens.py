"""Tokenization on executors, and splitting of tokenized documents to fit a sequence length."""

import json
import os
import re
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from string import ascii_letters
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from costline.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    expand_ranges,
    lengths_to_offsets,
)
from costline.llm.corpus import select_texts

TEXT_BYTES_PER_BATCH = 4 * 2**20

_CACHE_BYTES = 24 * 2**20

# An optional space followed by Latin or Cyrillic letters is one pre-token in every Unicode version.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` JSON definition and its EOS token id, serialized with each task."""

    definition: str
    end_id: int
    size: int
    splits_into_words: bool

    @classmethod
    def load(
        cls, file_name: str, end_id: int, directory: str | None = None
    ) -> "Vocabulary":
        """Load a JSON definition from a local directory, which defaults to ``TOKENIZER_DIR``."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], file_name)
        definition = path.read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_plain_byte_level = (
            config.get("normalizer") is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and all(_is_single_word_token(token) for token in config["added_tokens"])
        )
        added_ids = [token["id"] for token in config["added_tokens"]]
        size = max(len(config["model"]["vocab"]) - 1, end_id, *added_ids) + 1
        return cls(definition, end_id, size, bool(is_plain_byte_level))


def select_utf8_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing invalid UTF-8 sequences."""
    return select_texts(documents).select(
        "doc_id", F.make_valid_utf8("text").alias("text")
    )


class CachingEncoder:
    """Tokenizer wrapper that produces identical ids but caches the encoding of each distinct word."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable the model's word cache: it outlives the model, leaking memory in reused workers.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with EOS after each text, and the count per text."""
        data, offsets = to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._vocabulary.splits_into_words:
            is_boundary[_find_word_starts(data)] = True
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pc.dictionary_encode(to_binary_array(data, word_offsets))
        cache_indices = self._entries_for(words.dictionary)[words.indices.to_numpy()]
        lengths = np.diff(self._id_offsets)[cache_indices]
        ids = self._ids[expand_ranges(self._id_offsets[cache_indices], lengths)]
        text_bounds = lengths_to_offsets(lengths)[
            np.searchsorted(word_offsets, offsets)
        ]
        return (
            np.insert(ids, text_bounds[1:], self._vocabulary.end_id),
            np.diff(text_bounds) + 1,
        )

    def _entries_for(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any misses first."""
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        cache_indices = np.full(len(words), -1)
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            words.take(misses).cast(pa.string()), _PLAIN_WORD_PATTERN
        )
        is_plain = (
            is_plain.to_numpy(zero_copy_only=False) & self._vocabulary.splits_into_words
        )
        for new_indices, encode in (
            (misses[is_plain], self._merged),
            (misses[~is_plain], self._encoded),
        ):
            cache_indices[new_indices] = len(self._words) + np.arange(len(new_indices))
            ids, lengths = encode(words.take(new_indices))
            self._words = pa.concat_arrays([self._words, words.take(new_indices)])
            self._id_offsets = np.append(
                self._id_offsets, len(self._ids) + np.cumsum(lengths)
            )
            self._ids = np.append(self._ids, np.array(ids, "<u4"))
        return cache_indices

    def _encoded(self, words: pa.Array) -> tuple[list[int], np.ndarray]:
        """Run the full tokenizer and return the concatenated token ids and the count per word."""
        strings = words.cast(pa.string()).to_pylist()
        encoding = self._tokenizer.encode(
            strings, is_pretokenized=True, add_special_tokens=False
        )
        word_ids = np.array(encoding.word_ids, np.int64)
        return encoding.ids, np.bincount(word_ids, minlength=len(words))

    def _merged(self, words: pa.Array) -> tuple[list[int], np.ndarray]:
        """Encode plain words like :meth:`_encoded`, skipping the unneeded pre-tokenization."""
        data, offsets = to_bytes_and_offsets(words)
        byte_level_text = _BYTE_ALPHABET[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        ids = []
        id_offsets = [0]
        for start, end in pairwise(offsets.tolist()):
            ids += [token.id for token in tokenize(byte_level_text[start:end])]
            id_offsets.append(len(ids))
        return ids, np.diff(id_offsets)

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._id_offsets = np.zeros(1, np.int64)
        self._ids = np.empty(0, "<u4")


class Pieces(NamedTuple):
    """Each piece's document index, ordinal and start offset within that document, and length."""

    document: np.ndarray
    number: np.ndarray
    start: np.ndarray
    length: np.ndarray


def split_into_pieces(
    lengths: np.ndarray, capacity: int, short_first: bool = False
) -> Pieces:
    """Split each document into pieces of ``capacity`` tokens plus any remainder, dropping none."""
    piece_counts = -(-lengths // capacity)
    doc_indices = np.repeat(np.arange(len(lengths)), piece_counts)
    piece_numbers = expand_ranges(np.zeros_like(piece_counts), piece_counts)
    shortfall = (piece_counts * capacity - lengths)[doc_indices] if short_first else 0
    starts = np.maximum(piece_numbers * capacity - shortfall, 0)
    ends = np.minimum((piece_numbers + 1) * capacity - shortfall, lengths[doc_indices])
    return Pieces(doc_indices, piece_numbers, starts, ends - starts)


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_WHITESPACE = _byte_mask(b" \t\n\r")
_IS_LETTER = _byte_mask(ascii_letters.encode())
_IS_PUNCTUATION = _byte_mask(b".,:;!?")

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to U+0100 onward.
_IS_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != 0x20 for byte in range(256)]
)
_BYTE_ALPHABET = np.where(
    _IS_VISIBLE, np.arange(256), 255 + np.cumsum(~_IS_VISIBLE)
).astype("<u2")


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits, regardless of context.

    It never joins whitespace to a preceding visible character, or punctuation to a preceding
    letter. No two-byte character from U+00C0 onward is whitespace. A missed split only affects
    performance.
    """
    candidates = np.flatnonzero(data[2:] < ord("@"))
    second_previous = data[candidates]
    previous = data[1:][candidates]
    current = data[2:][candidates]
    follows_visible = ((previous > 0x20) & (previous < 0x7F)) | (
        (second_previous >= 0xC3) & (second_previous <= 0xDF)
    )
    is_split = (follows_visible & _IS_WHITESPACE[current]) | (
        _IS_LETTER[previous] & _IS_PUNCTUATION[current]
    )
    return candidates[is_split] + 2


def _is_single_word_token(added_token: dict) -> bool:
    """Return whether a special token is still recognised when texts are encoded word by word."""
    content = np.frombuffer(b"__" + added_token["content"].encode(), np.uint8)
    depends_on_context = (
        added_token["lstrip"] or added_token["rstrip"] or added_token["single_word"]
    )
    is_plain_text = (
        re.match(_PLAIN_WORD_PATTERN, added_token["content"])
        or added_token["content"].isspace()
    )
    return not (depends_on_context or is_plain_text or len(_find_word_starts(content)))
