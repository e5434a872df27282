import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cloakroom.llm.banding import pair_parts_across_components, pair_parts_by_band
from cloakroom.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
)
from cloakroom.llm.minhash import (
    Shingles,
    posterior_match_probability,
    prune_candidates,
    build_pruning_schedule,
)
from cloakroom.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    connected_components,
    generate_text,
    read_table,
    with_colliding_columns,
    words,
)
from tests.support import collect_records, collect_row_counts


def apply_random_edits(text, seed, n_edits):
    tokens, rng = words(text), random.Random(seed)
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{seed}"
    return " ".join(tokens)


def number_range_text(start, stop):
    return " ".join(map(str, range(start, stop)))


ROWS = [
    *[
        (n, apply_random_edits(generate_text("crowd", 200), n, n % 5), "en")
        for n in range(90)
    ],
    *[(199 - n, number_range_text(10 * n, 10 * n + 104), "en") for n in range(30)],
    *[
        (200 + n, f"{generate_text('shared', 70)} {generate_text(n, 20)}", "en")
        for n in range(30)
    ],
    # Document 300 shares 80 of its 100 shingles with 301 (exactly the threshold) and 79 with 302.
    (300, number_range_text(1_000, 1_104), "en"),
    (301, number_range_text(1_000, 1_084), "en"),
    (302, number_range_text(1_021, 1_104), "en"),
    (303, " one\n", "en"),
    (304, apply_random_edits(generate_text("very long", 60_000), 0, 900), "en"),
    (305, apply_random_edits(generate_text("no ID", 120), 0, 1), "en"),
    *EDGE_CASE_DOCUMENTS,
]


def brute_force(rows):
    shingle_sets = []
    for _, text, *_ in rows:
        tokens = words(text)
        shingle_sets.append(
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))} - {()}
        )

    def is_similar(a, b):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if not min_size or 5 * min_size < 4 * max_size:
            return (rows[a][1] or "") == (rows[b][1] or "")
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        return 5 * n_shared >= 4 * (min_size + max_size - n_shared)

    doc_ids = [row[0] for row in rows]
    return list(zip(doc_ids, *connected_components(doc_ids, is_similar)))


def expected_representatives(rows):
    class_ids = [class_id for *_, class_id in brute_force(rows)]
    return Counter(
        {row for row, class_id in zip(rows, class_ids) if row[0] == class_id}
    )


def count_class_assignments(records):
    return Counter((row["doc_id"], row["n_links"], row["class_id"]) for row in records)


def test_posterior_matches_numerical_integration():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    density = similarity**20 * (1 - similarity) ** 12
    expected = density[similarity >= 0.8].sum() / density.sum()
    assert posterior_match_probability(0.8, 20, 32) == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize(("n_shared", "n_left"), [(80, 2_000), (40, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(n_shared, n_left):
    starts = range(0, 400_000, 200)
    texts = [
        number_range_text(start, start + size + 4)
        for start in starts
        for size in (100, n_shared)
    ]
    shingles = Shingles.of(pa.array(texts), 5)
    left_indices = np.arange(0, len(texts), 2)
    signatures = shingles.signatures()
    similarity = n_shared / 100
    assert set(shingles.jaccard(left_indices, left_indices + 1)) == {similarity}
    assert (
        len(
            prune_candidates(
                signatures,
                left_indices,
                left_indices + 1,
                build_pruning_schedule(0.8, 1e-5),
            )[0]
        )
        == n_left
    )

    # The posterior is valid only if matches are independent across hash functions.
    n_matches = (signatures[left_indices] == signatures[left_indices + 1]).sum(axis=1)
    assert n_matches.mean() == pytest.approx(160 * similarity, rel=0.01)
    assert n_matches.var() == pytest.approx(
        160 * similarity * (1 - similarity), rel=0.1
    )


def test_links_and_classes_match_brute_force_across_tiles(spark, no_broadcasts):
    docs_df = with_colliding_columns(documents(spark, ROWS), "n_links")
    records = collect_records(jaccard_join(docs_df, SimilarityConfig(part_size=16)))
    assert count_class_assignments(records) == Counter(brute_force(ROWS))
    assert {(300, 1, 300), (302, 0, 302), (199, 1, 170)} <= count_class_assignments(
        records
    ).keys()
    assert_extra_columns_preserved(records)


def test_deduplication_keeps_one_row_per_class(spark):
    assert collect_row_counts(
        drop_near_duplicates(documents(spark, ROWS))
    ) == expected_representatives(ROWS)


def test_preclustering_finds_duplicates_linked_to_single_cluster_member(spark):
    shared_prefix = number_range_text(5_000, 5_200)
    cluster_texts = [
        f"{shared_prefix} {generate_text(1_000 + n, 20)}" for n in range(100)
    ]
    leaf_texts = [
        f"{text} {generate_text(2_000 + n, 45)}"
        for n, text in enumerate(cluster_texts[:12])
    ]
    isolated_texts = [
        f"{shared_prefix} {generate_text(3_000 + n, 65)}" for n in range(12)
    ]
    skewed_rows = [
        (400 + n, text, "en")
        for n, text in enumerate(cluster_texts + leaf_texts + isolated_texts)
    ]
    n_links = [count for _, count, _ in brute_force(skewed_rows)]
    assert n_links[len(cluster_texts) :] == [1] * len(leaf_texts) + [0] * len(
        isolated_texts
    )

    deduplicated_df = drop_near_duplicates(
        documents(spark, skewed_rows + ROWS), SimilarityConfig(part_size=8)
    )
    assert collect_row_counts(deduplicated_df) == expected_representatives(
        skewed_rows + ROWS
    )


def test_pairing_skips_candidates_in_same_component(spark, no_broadcasts):
    n_members, part_size = 1_000, 10
    candidates_df = spark.range(n_members + 1).selectExpr(
        "id AS item",
        f"xxhash64(id DIV {part_size}) AS part",
        "1 AS bulk",
        "array(7L) AS bands",
    )
    components_df = spark.range(n_members).selectExpr("id AS item", "0L AS component")
    n_parts = n_members // part_size + 1
    assert pair_parts_by_band(candidates_df).count() == (n_members + 1) * n_parts
    assert (
        pair_parts_across_components(candidates_df, components_df, part_size).count()
        == n_members + n_parts
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")]
    records = collect_records(near_duplicate_classes(spark, sample_dir))
    assert count_class_assignments(records) == Counter(brute_force(rows))


def test_empty_input_returns_no_rows(spark):
    assert collect_records(jaccard_join(documents(spark, []))) == []
