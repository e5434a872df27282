import random
import re
from collections import Counter

import numpy as np
import pytest

from cloakroom.llm import substring_dedup
from cloakroom.llm.queries import passage_removals
from cloakroom.llm.substring_dedup import remove_repeated_passages
from cloakroom.llm.support.words import joined_hash, window_hashes
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    assert_matches_sql,
    documents,
    generate_text,
    with_colliding_columns,
    words,
    write_table,
)
from tests.support import collect_records

# A three-word vocabulary produces a graph with many branches, cycles and self-loops.
OVERLAPPING_REPEATS = [
    (n // 2 * 3, " ".join(random.Random(n).choices("aabc", k=n)), None)
    for n in range(120)
]
PASSAGES = [
    (5, f"{generate_text(1, 30)} {generate_text('passage', 50)}", "en"),
    (6, f"\n{generate_text('passage', 50).replace(' ', chr(9))}\n\nown end", "en"),
    (7, f"own {generate_text('passage', 49)} end", "en"),
    (8, f"{generate_text('twice', 60)} {generate_text('twice', 60)}", "en"),
    (None, generate_text("twice", 60), "en"),
    (-1, "echo " * 51, "en"),
    (9, "echo " * 300, "en"),
    (10, generate_text("no ID", 120), "en"),
    (11, generate_text("very long", 30_000), "en"),
    (12, generate_text("same ID", 70), "en"),
    *EDGE_CASE_DOCUMENTS,
]


def brute_force(rows, window_size):
    def extract_ngrams(text):
        tokens = words(text)
        return [
            tuple(tokens[i : i + window_size])
            for i in range(len(tokens) - window_size + 1)
        ]

    min_doc_id_by_ngram = {}
    for doc_id, text, _ in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: -r[0]
    ):
        min_doc_id_by_ngram |= dict.fromkeys(extract_ngrams(text), doc_id)
    results = Counter()
    for doc_id, text, _ in rows:
        doc_ngrams = extract_ngrams(text) if doc_id is not None else []
        repeat_starts = [
            i
            for i, ngram in enumerate(doc_ngrams)
            if min_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in repeat_starts for offset in range(window_size)
        }
        leading_whitespace, *words_with_whitespace = re.split(
            r"(?<!\S)(?=\S)", text or "", flags=re.ASCII
        )
        deduplicated_text = leading_whitespace + "".join(
            word
            for i, word in enumerate(words_with_whitespace)
            if i not in removed_positions
        )
        results[doc_id, text and deduplicated_text, len(removed_positions)] += 1
    return results


def count_results(records):
    return Counter((row["doc_id"], row["text"], row["n_removed"]) for row in records)


@pytest.mark.parametrize(
    ("rows", "window"),
    [(OVERLAPPING_REPEATS, 8), (PASSAGES, 50)],
    ids=["tangled", "odd"],
)
def test_texts_match_brute_force_and_removed_spans_match_source(
    spark, no_broadcasts, rows, window
):
    docs_df = with_colliding_columns(documents(spark, rows).repartition(3), "n_removed")
    n_bytes = sum(len(text or "") for _, text, _ in rows)
    records = collect_records(remove_repeated_passages(docs_df, window, n_bytes // 3))
    assert count_results(records) == brute_force(rows, window)
    assert_extra_columns_preserved(records)

    def get_passages(doc_id, start, n_words):
        return {
            tuple(words(row[1])[start:][:n_words]) for row in rows if row[0] == doc_id
        }

    for record in records:
        for start, n_words, source_id, source_start in map(
            dict.values, record["removed_spans"]
        ):
            assert source_id < record["doc_id"]
            doc_passages = get_passages(record["doc_id"], start, n_words)
            assert n_words in map(
                len, doc_passages & get_passages(source_id, source_start, n_words)
            )


def test_edge_hash_collisions_do_not_affect_results(spark, monkeypatch):
    def colliding_window_hashes(hashes, width):
        bucketed_hashes = window_hashes(hashes, width) % np.uint64(500)
        return joined_hash(bucketed_hashes, bucketed_hashes)

    monkeypatch.setattr(substring_dedup, "window_hashes", colliding_window_hashes)
    records = collect_records(
        remove_repeated_passages(documents(spark, OVERLAPPING_REPEATS), 10)
    )
    assert count_results(records) == brute_force(OVERLAPPING_REPEATS, 10)


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(spark, passage_removals, sample_dir, "documents")


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_DOCUMENTS[:5], []], ids=["no windows", "empty"]
)
def test_tables_without_passages_match_reference_sql(spark, tmp_path, rows):
    data_dir = write_table(tmp_path, "documents", rows, DOCUMENTS_SCHEMA)
    assert_matches_sql(spark, passage_removals, data_dir, "documents")
