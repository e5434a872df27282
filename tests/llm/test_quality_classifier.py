import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cloakroom.llm.boosting import fit_trees
from cloakroom.llm.quality_classifier import (
    FEATURE_NAMES,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from cloakroom.llm.queries import quality_scores
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    read_table,
    with_colliding_columns,
    write_table,
)
from tests.support import create_df, collect_records, collect_row_counts

LABELS_SCHEMA = "doc_id long, quality int"

# Every other document is uppercased to make it a low-quality example.
ROWS = [
    (n, generate_text(n, 100) if n % 2 else generate_text(n, 100).upper(), "en")
    for n in range(120)
]


def test_flat_tree_traversal_matches_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(3_000, 4))
    labels = (features[:, 0] > 0.5) ^ (features[:, 1] > 0)
    model = fit_trees(features[500:], labels[500:].astype(float), 30, 3, 0.3)

    def traverse_tree(row, tree, node=0):
        if node >= 7:
            return model.leaves[tree, node - 7]
        goes_right = row[model.features[tree, node]] > model.thresholds[tree, node]
        return traverse_tree(row, tree, 2 * node + 1 + int(goes_right))

    logits = [
        model.bias + sum(traverse_tree(row, tree) for tree in range(30))
        for row in features[:500]
    ]
    scores = model.probabilities(features[:500])
    assert scores == pytest.approx(1 / (1 + np.exp(-np.array(logits))))
    assert np.mean((scores >= 0.5) == labels[:500]) > 0.96


def test_features_are_computed_independently_per_document():
    texts = pa.array(["A a", None, "a a a a b!\n", ""])
    _, null_features, text_features, empty_features = (
        dict(zip(FEATURE_NAMES, row)) for row in extract_text_features(texts)
    )
    assert null_features == empty_features == dict.fromkeys(FEATURE_NAMES, 0)
    expected = {
        "capitals": 0,
        "exclamations": 1 / 11,
        "mean_word_length": 6 / 5,
        "distinct_words": 2 / 5,
        "commonest_word": 4 / 5,
        "stuttered_words": 3 / 5,
        "distinct_trigrams": 2 / 5,
    }
    assert text_features.items() >= expected.items()


def test_model_predicts_held_out_labels(spark, sample_dir):
    scores = {
        record["doc_id"]: record
        for record in collect_records(quality_scores(spark, sample_dir))
    }
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, row in scores.items()
    )
    labels = read_table(sample_dir, "labels")
    held_out = [row for row in labels if scores[row["doc_id"]]["held_out"]]
    n_correct = sum(
        scores[row["doc_id"]]["predicted"] == row["quality"] for row in held_out
    )
    assert n_correct > 0.96 * len(held_out)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    data_dir = write_table(tmp_path, "documents", ROWS, DOCUMENTS_SCHEMA)
    results = []
    for flip in (0, 1):
        labels = [
            (n, (n + flip * (zlib.crc32(b"%d" % n) % 3 == 1)) % 2) for n in range(120)
        ]
        write_table(data_dir, "labels", labels, LABELS_SCHEMA)
        results.append(collect_row_counts(quality_scores(spark, data_dir)))
    assert results[0] == results[1]


def test_handles_edge_case_documents_and_labels(spark):
    labels = [(n, n % 2) for n in range(80)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (9001, 0),
        (9007, 1),
    ]
    docs_df = with_colliding_columns(
        documents(spark, ROWS + EDGE_CASE_DOCUMENTS), "score", "label"
    )
    records = collect_records(
        score_quality(
            docs_df, fit_quality_model(docs_df, create_df(spark, labels, LABELS_SCHEMA))
        )
    )
    assert Counter(tuple(row.values())[:3] for row in records) == Counter(
        ROWS + EDGE_CASE_DOCUMENTS
    )
    assert_extra_columns_preserved(records)
    scores = {record["doc_id"]: record["score"] for record in records}
    assert all(0 <= score <= 1 for score in scores.values())
    assert all(round(scores[n]) == n % 2 for n in range(80, 120))
    assert scores[9001] == scores[9002]


def test_scores_default_to_one_half_without_training_data(spark):
    model = fit_quality_model(documents(spark, []), create_df(spark, [], LABELS_SCHEMA))
    assert collect_records(score_quality(documents(spark, []), model)) == []
    assert list(
        collect_row_counts(score_quality(documents(spark, ROWS), model).select("score"))
    ) == [(0.5,)]
