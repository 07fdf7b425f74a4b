"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing tion".split(),
    "de": "sch ein ung keit ber ach ge ver zu ü ö ä ß pf".split(),
    "ru": "ста но про ени ов ка ли ры жи щё дь юг".split(),
}

CLASHING_COLUMNS = (
    """text_hash row_key kept keep_id digest content salt salts count shard slot
block order piece start end length offset ids sequence_id anchor owner perplexity threshold
language score lang_pred spans passes window position values leaks contaminated fingerprint
component_id leader item_id""".split()
)


def random_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate random words from a language's syllables."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def table(spark: SparkSession, rows: Iterable[tuple], parts: int = 3) -> DataFrame:
    """Build a DataFrame from (id, text[, lang]) rows, adding columns to test name collisions."""
    padded_rows = [(*row, "en")[:3] for row in rows]
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    columns = [[row[i] for row in padded_rows] for i in range(3)]
    documents = spark.createDataFrame(pa.table(columns, schema=schema)).coalesce(parts)
    return documents.withColumns({name: F.lit("theirs") for name in CLASHING_COLUMNS})


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty, blank and very long texts, and duplicate rows and ids."""
    duplicate_row = (7, random_text(1, 60), "en")
    return [
        (1, None, "en"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c ", "en"),
        (4, "12 345 !!", "en"),
        (5, "x", "en"),
        (6, random_text(2, 30_000), "en"),
        duplicate_row,
        duplicate_row,
        (8, random_text(3, 50), "en"),
        (8, random_text(4, 50, "de"), "de"),
        (None, random_text(5, 50), "en"),
        (None, random_text(6, 50, "ru"), None),
        (None, None, None),
        (-(2**63), "Ünï 😀 nul\x00 İ  wide　space <|endoftext|> it's", "de"),
        (2**63 - 1, "ab" * 3000, "en"),
    ]


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, regardless of input order."""
    return sorted(map(tuple, rows), key=repr)
