import re
import zlib

import numpy as np
import pytest

from costline.llm import queries
from costline.llm.corpus import read_table
from costline.llm.language_id import (
    LanguageFilterRules,
    drop_unidentified,
    identify_languages,
    train_language_filters,
)
from tests.llm.corpora import (
    SYLLABLES,
    make_edge_case_rows,
    random_text,
    table,
    sort_rows,
)

TRAINING_ROWS = [
    (seed, random_text(seed, 150, lang), lang)
    for lang in SYLLABLES
    for seed in range(20)
]


def ngrams(text):
    data = b" %b " % b" ".join(re.findall(rb"[a-z\x80-\xff]+", text.lower().encode()))
    return [data[i : i + n] for n in (3, 5) for i in range(len(data) - n + 1)]


@pytest.fixture(scope="module")
def filters(spark):
    return train_language_filters(table(spark, TRAINING_ROWS + make_edge_case_rows()))


@pytest.mark.parametrize("address_bits, tolerance", [(21, 1e-3), (12, 0.08)])
def test_score_matches_fraction_of_known_ngrams(spark, address_bits, tolerance):
    rules = LanguageFilterRules(address_bits=address_bits, min_share=0)
    filters = train_language_filters(table(spark, TRAINING_ROWS), rules)
    assert (filters.false_positive_rates().max() > 0.3) == (address_bits == 12)
    mixed_text = (
        f"{random_text(100, 3000, 'de').title()}, 42!\n{random_text(101, 600, 'ru')}"
    )
    german_ngrams = {
        gram for _, text, lang in TRAINING_ROWS if lang == "de" for gram in ngrams(text)
    }
    (prediction,) = identify_languages(
        table(spark, [(1, mixed_text)]), filters
    ).collect()
    assert prediction.lang_pred == "de"
    expected_score = np.mean([gram in german_ngrams for gram in ngrams(mixed_text)])
    assert prediction.score == pytest.approx(expected_score, abs=tolerance)


def test_only_texts_without_letters_are_undetermined(spark, filters):
    predictions = identify_languages(
        table(spark, make_edge_case_rows()), filters
    ).collect()
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in predictions)
    assert sort_rows(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == sort_rows(
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text, _ in make_edge_case_rows()
    )


def test_long_text_is_scored_without_truncation(spark, filters):
    text = f"{random_text(1, 100_000, 'en')} {random_text(2, 150_000, 'de')}"
    assert (
        identify_languages(table(spark, [(1, text)]), filters).first().lang_pred == "de"
    )


def test_supports_more_than_eight_languages(spark):
    def make_shifted_text(seed, lang_index):
        return random_text(seed, 300).translate(
            {c: c + 0x4E00 + 64 * lang_index for c in range(97, 123)}
        )

    filters = train_language_filters(
        table(spark, [(n, make_shifted_text(1, n), f"l{n}") for n in range(11)])
    )
    predictions_df = identify_languages(
        table(spark, [(n, make_shifted_text(2, n)) for n in range(11)]), filters
    )
    assert all(row.lang_pred == f"l{row.doc_id}" for row in predictions_df.collect())


def test_drops_unknown_scripts_and_texts_without_letters(spark, filters):
    rows = [
        (1, random_text(200, 40, "ru")),
        (2, "ελληνικά γράμματα εδώ"),
        (3, None),
        (None, "1 + 1"),
    ]
    rows += [(None, random_text(201, 40)), (1, "?")]
    actual = (
        drop_unidentified(table(spark, rows), filters)
        .select("doc_id", "text")
        .collect()
    )
    assert sort_rows(actual) == sort_rows([rows[0], rows[4]])


def test_per_language_threshold_applies_to_rows_with_duplicate_or_null_ids(
    spark, filters
):
    english = random_text(202, 40, "en")
    german = random_text(203, 40, "de")
    rows = [
        (doc_id, text)
        for text in (english, german, None)
        for doc_id in (1, 1, None, None)
    ]
    filtered_df = drop_unidentified(
        table(spark, rows), filters, min_score=0, by_language={"de": 1.1}
    )
    assert sort_rows(filtered_df.select("doc_id", "text").collect()) == sort_rows(
        rows[:4]
    )


def test_accuracy_on_held_out_documents(spark, data_dir):
    labels = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "lang").collect()
    )
    rows = queries.language_predictions(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
