from collections import Counter

import numpy as np
import pytest

from cloakroom.llm.domains import fit_domain_classifier
from cloakroom.llm.mixing import fit_sampling_rates, mix_documents
from cloakroom.llm.queries import LANGUAGE_WEIGHTS, mixing_rates
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    with_colliding_columns,
)
from tests.support import collect_records, collect_row_counts

LABELLED_DOCUMENTS = [
    (n, generate_text(f"example {n}", 80, lang), lang)
    for n in range(30)
    for lang in ("en", "de")
]
MONOLINGUAL_DOCUMENTS = [
    (n, generate_text(n, 100 + 9 * n, lang), lang)
    for n, lang in enumerate(["en", "en", "de"] * 60)
]
MIXED_LANGUAGE_DOCUMENTS = [
    (500 + n, f"{generate_text(n, 2)} {generate_text(n, 2, 'de')}", None)
    for n in range(100)
]
ROWS = MONOLINGUAL_DOCUMENTS + MIXED_LANGUAGE_DOCUMENTS + EDGE_CASE_DOCUMENTS


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_domain_classifier(
        documents(spark, LABELLED_DOCUMENTS + MIXED_LANGUAGE_DOCUMENTS), "lang", 20
    )


def token_matrix(records):
    """Return a document-by-domain matrix of expected token counts and each document's sampling rate."""
    token_counts = [
        [record["n_tokens"] * p for _, p in record["posteriors"]] for record in records
    ]
    return np.array(token_counts), np.array([record["rate"] for record in records])


def test_expected_token_counts_match_targets(spark, classifier):
    docs_df = with_colliding_columns(documents(spark, ROWS), "rate")
    records = collect_records(
        fit_sampling_rates(
            docs_df, classifier, {"de": 3, "en": 2, "unknown": 5}, size=0.9
        )
    )
    assert Counter(tuple(record.values())[:3] for record in records) == Counter(ROWS)
    assert_extra_columns_preserved(records)

    posteriors = {record["doc_id"]: dict(record["posteriors"]) for record in records}
    assert all(
        posteriors[doc_id][lang] > 0.99 for doc_id, _, lang in MONOLINGUAL_DOCUMENTS
    )
    assert (
        sum(
            0.1 < posteriors[doc_id]["en"] < 0.9
            for doc_id, _, _ in MIXED_LANGUAGE_DOCUMENTS
        )
        > 50
    )

    token_counts, rates = token_matrix(records)
    assert rates @ token_counts == pytest.approx(
        0.9 * token_counts.sum() * np.array([0.6, 0.4]), rel=1e-3
    )
    assert all(abs(record["n_copies"] - record["rate"]) < 1 for record in records)


def test_infeasible_target_converges_to_least_squares_optimum(spark, classifier):
    rates_df = fit_sampling_rates(
        documents(spark, MIXED_LANGUAGE_DOCUMENTS), classifier, {"de": 1}, max_rate=1.2
    )
    token_counts, rates = token_matrix(collect_records(rates_df))
    assert (rates.min(), rates.max()) == (0, 1.2)

    posteriors = token_counts / token_counts.sum(axis=1, keepdims=True)
    targets = np.array([token_counts.sum(), 0])
    weight_matrix, optimal_rates = np.linalg.inv(posteriors.T @ token_counts), np.ones(
        len(rates)
    )
    for _ in range(5_000):
        optimal_rates = np.clip(
            optimal_rates
            + posteriors @ weight_matrix @ (targets - optimal_rates @ token_counts),
            0,
            1.2,
        )
    loss, min_loss = (
        residual @ weight_matrix @ residual
        for residual in targets - np.stack([rates, optimal_rates]) @ token_counts
    )
    assert loss == pytest.approx(min_loss, rel=0.01)


def test_mixing_samples_unmodified_rows_in_target_proportions(spark, classifier):
    row_counts = collect_row_counts(
        mix_documents(
            documents(spark, MONOLINGUAL_DOCUMENTS), classifier, {"de": 0.7, "en": 0.3}
        )
    )
    assert row_counts.keys() < set(MONOLINGUAL_DOCUMENTS)
    token_counts = Counter()
    for (_, text, lang), n_copies in row_counts.items():
        token_counts[lang] += n_copies * len(text.split())
    assert token_counts["de"] / token_counts.total() == pytest.approx(0.7, abs=0.06)


@pytest.mark.parametrize(
    "rows", [MIXED_LANGUAGE_DOCUMENTS, []], ids=["unlabelled", "empty"]
)
def test_mixing_is_noop_without_domains(spark, rows):
    empty_classifier = fit_domain_classifier(documents(spark, rows), "lang")
    assert collect_row_counts(
        mix_documents(documents(spark, rows), empty_classifier, {"en": 1})
    ) == Counter(rows)


def test_sample_corpus_matches_target_language_weights(spark, sample_dir):
    token_counts = Counter()
    for record in collect_records(mixing_rates(spark, sample_dir)):
        token_counts[record["lang"]] += record["rate"] * record["n_tokens"]
    proportions = {
        lang: count / token_counts.total() for lang, count in token_counts.items()
    }
    assert proportions == pytest.approx(LANGUAGE_WEIGHTS, abs=0.01)
