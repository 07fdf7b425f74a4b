import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from costline.llm import queries
from costline.llm.corpus import read_table
from costline.llm.kneser_ney import (
    VOCABULARY,
    is_rare,
    train_language_model,
    hash_words,
)
from costline.llm.perplexity import compute_perplexity
from costline.llm.quality import classify_quality, select_trusted_documents
from costline.llm.tallies import decode_block, encode_block
from tests.llm.corpora import make_edge_case_rows, table, sort_rows


def random_sentence(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"word{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(1, 60))
    )


TRUSTED_ROWS = [(seed, random_sentence(seed)) for seed in range(300)]


def extract_trigrams(text):
    words = [0, 0, *text.encode().split(), 0]
    return [tuple(words[i : i + 3]) for i in range(len(words) - 2)]


def build_reference_model(texts):
    """Return ``P(w | u v)`` under modified Kneser-Ney (Chen and Goodman), using plain dicts."""
    counts = {3: Counter(gram for text in texts for gram in extract_trigrams(text))}
    for order in (2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])
    discount = {}
    context_totals = Counter()
    backoff_mass = Counter()
    for order, grams in counts.items():
        n = Counter(grams.values())
        y = n[1] / (n[1] + 2 * n[2])
        discount[order] = [0, *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3))]
        for gram, count in grams.items():
            context_totals[gram[:-1]] += count
            backoff_mass[gram[:-1]] += discount[order][min(count, 3)]

    def probability(gram):
        if not gram:
            return 1 / VOCABULARY
        if not context_totals[gram[:-1]]:
            return probability(gram[1:])
        count = counts[len(gram)][gram]
        discounted_count = count - discount[len(gram)][min(count, 3)]
        return (
            discounted_count + backoff_mass[gram[:-1]] * probability(gram[1:])
        ) / context_totals[gram[:-1]]

    return probability


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(table(spark, TRUSTED_ROWS), words_per_shard=500)


def test_block_encoding_round_trips_int64_extremes():
    values = np.array([[-(2**63), -1, 0, 2**63 - 1], [5, -(2**63), 2**63 - 1, 0]])
    assert (decode_block(encode_block(values)) == values).all()


def test_word_hash_uses_all_bytes():
    words = [
        "a",
        "a\x00",
        "A",
        "abcdefgh",
        "abcdefghi",
        "x" * 40,
        "x" * 20 + "y" + "x" * 19,
    ]
    hashes, counts = hash_words(
        pa.array([" ".join(words), "", "\n\t".join(words) + " "])
    )
    assert counts.tolist() == [8, 1, 8]
    assert hashes[:8].tolist() == hashes[9:].tolist() and len(set(hashes[:8])) == 8


def test_sharded_perplexity_matches_reference_model(spark, model):
    rows = make_edge_case_rows() + [
        (100 + seed, random_sentence(seed)) for seed in range(280, 340)
    ]
    probability = build_reference_model(text for _, text in TRUSTED_ROWS)
    losses_by_doc = defaultdict(list)
    for doc_id, text, *_ in rows:
        if (text or "").encode().split():
            doc_key = text if doc_id is None else doc_id
            losses_by_doc[doc_key] += [
                -math.log(probability(gram)) for gram in extract_trigrams(text)
            ]
    scores = {
        doc_key: math.exp(np.mean(losses)) for doc_key, losses in losses_by_doc.items()
    }
    expected = sort_rows((row[0], scores.get(row[row[0] is None])) for row in rows)

    actual = compute_perplexity(
        table(spark, rows), model, passes=3, words_per_task=1000
    ).collect()
    assert sort_rows(actual) == [
        (doc_id, score and pytest.approx(score, 1e-4)) for doc_id, score in expected
    ]
    assert model.unigram_probabilities.value.sum(dtype=float) == pytest.approx(1)


def test_hash_collisions_do_not_merge_counts_in_large_vocabulary(spark):
    def make_text(prefix, start):
        return " ".join(f"{prefix}{n}" for n in range(start, start + 20))

    # At this vocabulary size, hundreds of word pairs collide in the low bits of their hashes.
    trusted_texts = [text for _, text in TRUSTED_ROWS] + [
        make_text("known", n) for n in range(0, 40_000, 20)
    ]
    eval_texts = trusted_texts + [make_text("unseen", n) for n in range(0, 10_000, 20)]
    probability = build_reference_model(trusted_texts)
    expected = {
        doc_id: math.exp(
            -np.mean([math.log(probability(gram)) for gram in extract_trigrams(text)])
        )
        for doc_id, text in enumerate(eval_texts)
    }
    model = train_language_model(table(spark, enumerate(trusted_texts)))
    scored_df = compute_perplexity(
        table(spark, enumerate(eval_texts)), model, passes=1, words_per_task=5000
    )
    actual = dict(scored_df.collect())
    assert (
        sum(actual[n] != pytest.approx(score, 1e-4) for n, score in expected.items())
        == 0
    )


def test_unseen_words_share_a_short_id_distinct_from_trusted_words(spark):
    known, unseen = (
        " ".join(f"{prefix}{n}" for n in range(20_000))
        for prefix in ("known", "unseen")
    )
    layout = train_language_model(table(spark, [(1, known)])).layout
    known, unseen = (
        layout.trigrams(pa.array([text]))[0][2, :-1] for text in (known, unseen)
    )
    assert len(set(known)) == 20_000 and is_rare(known).any()
    assert is_rare(unseen).mean() < 0.01 and not set(known) & set(unseen)


def test_quantile_threshold_is_computed_per_language(spark, model):
    rows = [
        (seed, random_sentence(seed), ["en", "de", None][seed % 3])
        for seed in range(400, 460)
    ]
    rows += [(1, None, "en"), (2, " ", "fr"), (3, "word1", "es"), (4, "word1", "es")]
    classified = classify_quality(
        table(spark, rows), model, keep_quantile=0.25
    ).collect()
    assert len(classified) == len(rows)
    for row in classified:
        lang_scores = sorted(
            r.perplexity for r in classified if r.lang == row.lang and r.perplexity
        )
        assert row.threshold == (
            lang_scores[math.ceil(len(lang_scores) / 4) - 1] if lang_scores else None
        )
        assert row.kept == (
            row.perplexity is not None and row.perplexity <= row.threshold
        )


def test_only_high_quality_non_toxic_documents_are_trusted(spark):
    labels = [
        (1, 1, 0),
        (1, 1, 0),
        (2, 1, 1),
        (3, 0, 0),
        (4, 1, None),
        (5, None, 0),
        (None, 1, 0),
    ]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    trusted = select_trusted_documents(
        table(spark, make_edge_case_rows()), labels
    ).collect()
    assert sorted(row.doc_id for row in trusted) == [1, 4]


def test_drops_low_quality_and_keeps_high_quality_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = train_language_model(
        select_trusted_documents(documents, labels.filter("doc_id % 4 != 0"))
    )
    held_out_df = classify_quality(documents, model).join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    )
    keep_rates = dict(
        held_out_df.selectExpr("quality", "int(kept) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.5


def test_query_classifies_every_document(spark, data_dir):
    classified = queries.perplexity_quality(spark, data_dir).collect()
    assert len({row.doc_id for row in classified}) == len(classified) == 1000
    assert sum(row.kept for row in classified) == pytest.approx(900, abs=10)
