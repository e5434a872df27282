import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cloakroom.llm.quality_rules import (
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_corpus,
    evaluate_documents,
    fit_language_profiles,
)
from cloakroom.llm.queries import quality_verdicts
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    read_table,
    with_colliding_columns,
    words,
)
from tests.support import collect_records

CLEAN_DOCUMENTS = [
    (start_id + i, generate_text(i, 60 + 20 * i, lang), lang)
    for start_id, lang in ((0, "en"), (100, "de"))
    for i in range(25)
]
# Deliberately low-quality documents. One is duplicated to make up a third of all rows.
LOW_QUALITY_DOCUMENTS = [
    *[(200, generate_text("shouting", 300).upper(), "en")] * 35,
    (201, generate_text("symbols", 300).replace(" ", "### "), "en"),
    (
        202,
        " ".join(
            word for word in words(generate_text("keywords", 900)) if len(word) > 4
        ),
        "en",
    ),
    (203, generate_text("wrong language", 600, "de"), "en"),
    (204, generate_text("no language", 300).upper(), None),
]
BOUNDARY_DOCUMENTS = [
    (300, "a b c a b c a", "en"),
    (301, "x x x x", "en"),
    (302, "a b\n \n \na b\na b\r\n\na b", "en"),
    (303, " ".join(map(str, [*range(25), *range(25), *range(100, 150)])), "en"),
    (304, " ".join(map(str, [*range(25), *range(25), *range(100, 149)])), "en"),
]
ROWS = (
    CLEAN_DOCUMENTS + LOW_QUALITY_DOCUMENTS + BOUNDARY_DOCUMENTS + EDGE_CASE_DOCUMENTS
)


def base_counts(text):
    tokens = words(text)
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    }


@pytest.fixture(scope="module")
def judged(spark):
    docs_df = with_colliding_columns(documents(spark, ROWS), "KEPT", "n_words")
    return collect_records(evaluate_documents(docs_df, fit_language_profiles(docs_df)))


def test_base_counts_match_brute_force(judged):
    assert Counter(tuple(record.values())[:3] for record in judged) == Counter(ROWS)
    assert all(
        record.items() >= base_counts(record["text"]).items() for record in judged
    )
    assert not any(record["kept"] and record["base_failed"] for record in judged)
    assert_extra_columns_preserved(judged)


def test_deduplicated_evaluation_matches_per_document_evaluation(spark, judged):
    docs_df = with_colliding_columns(documents(spark, ROWS), "KEPT", "n_words")
    expected = [{name: row[name] for name in row if name != "text"} for row in judged]
    assert Counter(map(repr, collect_records(evaluate_corpus(docs_df)))) == Counter(
        map(repr, expected)
    )
    assert collect_records(evaluate_corpus(documents(spark, []))) == []


def test_divergence_rejects_low_quality_documents_that_pass_base_rules(judged):
    accepted_ids = {record["doc_id"] for record in judged if record["kept"]}
    assert accepted_ids == {row[0] for row in CLEAN_DOCUMENTS} | {9006, 9007, None}
    low_quality_records = [
        record
        for record in judged
        if record["doc_id"] in {row[0] for row in LOW_QUALITY_DOCUMENTS}
    ]
    assert not any(record["base_failed"] for record in low_quality_records)


def test_distances_are_null_for_short_texts_and_unknown_languages(judged):
    for record in judged:
        has_profile = record["lang"] in ("en", "de")
        assert (record["word_distance"] is not None) == (
            has_profile and record["n_words"] >= 80
        )
        assert (record["character_distance"] is not None) == (
            len(record["text"] or "") >= 200
        )


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [([1, 3], [2, 6]), ([5, 0], [0, 1]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distances_df = spark.range(1).select(
        *[jensen_shannon_distance(F.lit(a), F.lit(b)) for a, b in pairs]
    )
    half_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert list(distances_df.first()) == [
        0,
        1,
        pytest.approx(half_overlap_distance),
        None,
    ]


def test_verdicts_match_labels_without_python_udfs(spark, sample_dir, capsys):
    verdicts_df = quality_verdicts(spark, sample_dir)
    verdicts_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    verdicts_by_id = dict(
        verdicts_df.where("n_words >= 50").select("doc_id", "kept").collect()
    )
    labels = [
        row
        for row in read_table(sample_dir, "labels")
        if row["doc_id"] in verdicts_by_id
    ]
    assert sum(
        verdicts_by_id[row["doc_id"]] == row["quality"] for row in labels
    ) > 0.98 * len(labels)


@pytest.mark.parametrize("n_rows", [0, 2])
def test_only_base_rules_apply_without_language_profiles(spark, n_rows):
    filtered_df = drop_low_quality(
        documents(spark, [LOW_QUALITY_DOCUMENTS[0], BOUNDARY_DOCUMENTS[0]][:n_rows])
    )
    assert [
        tuple(record.values()) for record in collect_records(filtered_df)
    ] == LOW_QUALITY_DOCUMENTS[: n_rows // 2]
