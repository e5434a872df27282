from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
    write_table,
)
from tests.support import collect_records

CLEAN_DOCUMENTS = [
    (n, generate_text(n, 300, lang), lang)
    for n, lang in enumerate(["en", "en", "en", "de"] * 30)
]
INJECTED_DOCUMENTS = [
    (200, generate_text("shouting", 300).upper(), "en"),
    (201, generate_text(0, 300), "en"),
    (202, f"{generate_text(1, 300)} postscript", "en"),
    (203, f"{generate_text(2, 80)} own {generate_text('own', 200)}", "en"),
    (204, f"{generate_text(4, 100)} {generate_text(5, 100)}", "en"),
]


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output records, keyed by stage name."""
    output_dir = tmp_path_factory.mktemp("stages")
    docs_df = documents(
        spark, CLEAN_DOCUMENTS + INJECTED_DOCUMENTS + EDGE_CASE_DOCUMENTS
    )
    docs_df = docs_df.withColumn("n_chars", F.length("text").cast("long"))
    docs_df = with_colliding_columns(
        docs_df, "kept", "class_id", "n_removed", "rate", "ids"
    )
    expected_dtypes = docs_df.dtypes
    records_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        stage(spark, docs_df, str(output_dir)).write.parquet(f"{output_dir}/{name}")
        docs_df = spark.read.parquet(f"{output_dir}/{name}")
        records_by_stage[name] = collect_records(docs_df)
    return records_by_stage


def count_doc_ids(records):
    return Counter(record["doc_id"] for record in records)


def test_filter_stages_drop_only_expected_documents(after):
    clean_ids = Counter([*range(len(CLEAN_DOCUMENTS)), 9006, 9007, 9007, None])
    assert count_doc_ids(after["quality_rules"]) == clean_ids + Counter(
        [201, 202, 203, 204, 9007]
    )
    assert count_doc_ids(after["jaccard_join"]) == clean_ids + Counter([203, 204])
    assert count_doc_ids(after["substring_dedup"]) == clean_ids + Counter([203])


def test_only_row_with_repeated_passage_is_modified(after):
    stage_pairs = pairwise(list(after.values())[:-1])
    [modified_row] = [
        row
        for input_rows, output_rows in stage_pairs
        for row in output_rows
        if row not in input_rows
    ]
    assert modified_row["text"] == f"own {generate_text('own', 200)}"
    assert modified_row["n_chars"] == len(modified_row["text"])
    assert_extra_columns_preserved(after["mixing"])


def test_mixing_downsamples_dominant_language_and_output_is_fully_packed(after):
    dropped_rows = [
        row for row in after["substring_dedup"] if row not in after["mixing"]
    ]
    assert {row["lang"] or "en" for row in dropped_rows} == {"en"}
    first_pieces = [piece for piece in after["packing"] if piece["start"] == 0]
    assert count_doc_ids(first_pieces) == count_doc_ids(after["mixing"])
    n_tokens = sum(piece["doc_tokens"] for piece in first_pieces)
    assert sum(len(piece["ids"]) for piece in after["packing"]) == 4 * n_tokens


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    data_dir = write_table(
        tmp_path, "documents", [], f"{DOCUMENTS_SCHEMA}, n_chars long"
    )
    assert collect_records(corpus_pipeline.run(spark, data_dir)) == []
