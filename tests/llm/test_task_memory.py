from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import psutil
import pyarrow as pa
import pytest

from costline.llm.language_id import (
    calibrate_min_scores,
    drop_unidentified,
    train_language_filters,
)
from costline.llm.packing import pack_documents
from costline.llm.queries import (
    build_packing_plan_with_checksums,
    load_training_vocabulary,
)
from costline.llm.simhash import find_near_duplicates
from costline.llm.tokens import CachingEncoder
from costline.workspace import spool
from tests.llm.corpora import random_text, table

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_PASSES = {
    "training": lambda documents, _: train_language_filters(documents),
    "calibration": calibrate_min_scores,
    "language": drop_unidentified,
    "simhash": lambda documents, _: find_near_duplicates(documents),
    "plan": lambda documents, _: build_packing_plan_with_checksums(documents),
    "sequences": lambda documents, _: pack_documents(
        documents, load_training_vocabulary()
    ),
}


@pytest.fixture(scope="module")
def filters(spark):
    return train_language_filters(table(spark, [(1, random_text(1, 200))]))


@pytest.fixture(scope="module")
def long_texts(spark):
    text = random_text(2, 10_000)
    return spool(table(spark, [(doc_id, text) for doc_id in range(60)], parts=1))


def memory_after_each_encoder(vocabulary, num_encoders):
    words = pa.array(
        [" ".join(random_text(seed, 5).replace(" ", "") for seed in range(10_000))]
    )
    rss_bytes = []
    for _ in range(num_encoders):
        CachingEncoder(vocabulary).encode(words)
        rss_bytes.append(psutil.Process().memory_info().rss)
    return rss_bytes


def test_encoders_do_not_leak_memory(vocabulary):
    # Run in a new process so that memory freed by other tests cannot mask a leak.
    with ProcessPoolExecutor(1, get_context("spawn")) as executor:
        rss_bytes = executor.submit(memory_after_each_encoder, vocabulary, 13).result()
    assert rss_bytes[-1] - rss_bytes[2] < 25 * 2**20


@pytest.mark.parametrize("name", TEXT_PASSES)
def test_text_passes_limit_arrow_batch_size(spark, long_texts, filters, name):
    total_rows = spark.sparkContext.accumulator(0)
    oversized_batch_rows = spark.sparkContext.accumulator(0)

    def count_batch_rows(batches):
        for batch in batches:
            total_rows.add(len(batch))
            oversized_batch_rows.add(
                len(batch) if batch["text"].nbytes > 2 * 2**20 else 0
            )
            yield batch

    TEXT_PASSES[name](
        long_texts.mapInArrow(count_batch_rows, long_texts.schema), filters
    )
    assert total_rows.value >= 60 and oversized_batch_rows.value == 0
    assert spark.conf.get(BATCH_SETTING, None) is None


def test_session_batch_size_is_restored(spark, filters):
    spark.conf.set(BATCH_SETTING, "8m")
    try:
        calibrate_min_scores(table(spark, [(1, random_text(3, 20))]), filters)
        assert spark.conf.get(BATCH_SETTING) == "8m"
    finally:
        spark.conf.unset(BATCH_SETTING)
