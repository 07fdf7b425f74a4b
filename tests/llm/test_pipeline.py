from hashlib import sha256

import pytest

import corpus_pipeline
from costline.llm import queries
from costline.llm.corpus import read_table
from costline.workspace import spool
from tests.llm.corpora import make_edge_case_rows, random_text, table, sort_rows

OTHER_QUERIES = [
    queries.packed_token_matrices,
    queries.packing_plan,
    queries.repeated_string_removal,
    queries.perplexity_quality,
    queries.language_predictions,
    queries.simhash_components,
    corpus_pipeline.run,
]
BENCHMARK_ITEM = random_text(70, 30)


def write_data_dir(spark, output_dir, document_rows, benchmark_rows):
    table(spark, document_rows).write.parquet(str(output_dir / "documents.parquet"))
    benchmark = spark.createDataFrame(benchmark_rows, "item_id long, text string")
    benchmark.write.parquet(str(output_dir / "benchmark.parquet"))
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels.write.parquet(str(output_dir / "labels.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_data_dir(spark, tmp_path_factory.mktemp("empty"), [], [])


def test_each_stage_removes_expected_documents(spark, tmp_path):
    page = random_text(71, 200)
    article = random_text(72, 3000)
    rows = make_edge_case_rows() + [
        (20, page),
        (21, page.upper()),
        (22, article),
        (23, f"{article} thanks"),
    ]
    rows += [(24, f"{random_text(73, 100)} {BENCHMARK_ITEM}")]
    data_dir = write_data_dir(spark, tmp_path, rows, [(0, BENCHMARK_ITEM)])
    removed_ids_by_stage = {
        "language_id": [1, 2, 3, 4, None, None],
        "exact_dedup": [7, 20],
        "simhash_near_dedup": [23],
        "benchmark_decontamination": [24],
    }

    documents = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    remaining_ids = [row[0] for row in rows]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents = spool(stage(spark, documents, data_dir))
        for doc_id in removed_ids_by_stage[name]:
            remaining_ids.remove(doc_id)
        assert documents.schema == input_df.schema
        assert sort_rows(documents.select("doc_id").collect()) == sort_rows(
            zip(remaining_ids)
        ), name

    first_pieces = (
        corpus_pipeline.run(spark, data_dir).filter("piece = 0").select("doc_id")
    )
    assert sort_rows(first_pieces.collect()) == sort_rows(zip(remaining_ids))


def test_drops_unknown_latin_script_languages_and_keeps_known_languages(
    spark, data_root
):
    # Synthetic samples: a Dutch sentence, an Italian sentence and a list of hex digests.
    unknown_texts = [
        "De kinderen spelen in de tuin en de ouders drinken samen een kopje koffie onder de bomen.",
        "Domani mattina andiamo al mercato per comprare le verdure e il pane per la cena.",
        " ".join(sha256(bytes([n])).hexdigest() for n in range(20)),
    ]
    data_dir = str(data_root / "sf0.1")
    known_df = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    unknown_df = table(
        spark, [(-n, text, None) for n, text in enumerate(unknown_texts, 1)]
    )
    documents = known_df.union(unknown_df.select(known_df.columns))
    filtered_df = corpus_pipeline.identify_language(spark, documents, data_dir)
    counts = filtered_df.selectExpr(
        "count_if(doc_id < 0)", "count_if(doc_id >= 0)"
    ).first()
    assert tuple(counts) == (0, known_df.count())


@pytest.mark.parametrize("query", OTHER_QUERIES)
def test_empty_tables_return_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
