import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from cloakroom.llm.katz import (
    fit_katz,
    good_turing_discounts,
    load_model,
    save_model,
    score_documents,
)
from cloakroom.llm.queries import language_model_scores
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    documents,
    generate_text,
    read_table,
    with_colliding_columns,
)
from tests.support import collect_records

END_TOKEN = b"\n"


def tokenize(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def ngrams(text, n):
    padded = [None] * (n - 1) + tokenize(text)
    return [
        (tuple(padded[i : i + n - 1]), word) for i, word in enumerate(padded[n - 1 :])
    ]


class ReferenceKatz:
    """Dictionary-based reference implementation of the standard Katz backoff recursion."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        self.discounts = {}
        for n in range(1, order + 1):
            counts = Counter(ngram for text in texts for ngram in ngrams(text, n))
            for (context, word), count in counts.items():
                self.after[context][word] = count
            self.discounts[n] = good_turing_discounts(
                np.bincount([*counts.values()], minlength=8)
            )
        frequencies = Counter(self.after[()].values())
        self.n_unseen = max(
            frequencies[1] * (frequencies[1] - 1) // (2 * frequencies[2] + 2), 1
        )
        self.seen, self.weight = cache(self.seen), cache(self.weight)

    def seen(self, context):
        counts = self.after[context]
        discounts = self.discounts[len(context) + 1]
        total = counts.total() + all(count > 5 for count in counts.values())
        return {
            word: count * discounts[min(count, 6)] / total
            for word, count in counts.items()
        }

    def weight(self, context):
        lower_order_mass = sum(
            self.probability(context[1:], word)
            for word in self.seen(context)
            if context
        )
        return (1 - sum(self.seen(context).values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        if word in self.seen(context):
            return self.seen(context)[word]
        lower_order_prob = (
            self.probability(context[1:], word) if context else 1 / self.n_unseen
        )
        return self.weight(context) * lower_order_prob

    def scores(self, text):
        counts = self.after[()]
        total = counts.total() + 0.5 * (len(counts) + 1)
        return [
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            sum(math.log10((counts[token] + 0.5) / total) for token in tokenize(text)),
            sum(
                math.log10(self.probability(*ngram))
                for ngram in ngrams(text, self.order)
            ),
        ]


def assert_same_scores(records, rows, reference):
    columns = ["n_tokens", "n_known", "base_score", "score"]
    actual = sorted(
        [record["doc_id"] or -1, *map(record.get, columns)] for record in records
    )
    expected = sorted(
        [doc_id or -1, *reference.scores(text)] for doc_id, text, *_ in rows
    )
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-9)


def test_total_discount_equals_singleton_mass():
    frequencies = np.array([0, 1_000, 300, 140, 80, 50, 35, 500])
    discounts = good_turing_discounts(frequencies)
    assert sum(
        (1 - discounts[c]) * c * frequencies[c] for c in range(7)
    ) == pytest.approx(1_000)
    assert discounts[1] == pytest.approx((0.6 - 0.21) / (1 - 0.21))
    assert all(0 < factor < 1 for factor in good_turing_discounts(np.zeros(8))[1:6])


def test_saved_trigram_model_matches_normalized_reference(spark, tmp_path):
    train_rows = [(n, generate_text(n, 150), "en") for n in range(1, 40)] + [
        (50, "Sure thing", "en")
    ] * 20
    train_rows += EDGE_CASE_DOCUMENTS[:5]
    rows = (
        train_rows
        + EDGE_CASE_DOCUMENTS[5:]
        + [(60, "sure THING the of new sure the", "en")]
    )
    reference = ReferenceKatz([text for _, text, _ in train_rows], 3)
    for context in [
        (),
        (b"the",),
        (b"sure",),
        (None, None),
        (b"the", b"the"),
        (b"new", b"of"),
    ]:
        in_vocab_mass = sum(
            reference.probability(context, word) for word in reference.after[()]
        )
        assert in_vocab_mass + reference.n_unseen * reference.probability(
            context, b"new"
        ) == pytest.approx(1)

    fitted_model = fit_katz(
        with_colliding_columns(documents(spark, train_rows)), 3, 15_000
    )
    save_model(fitted_model, str(tmp_path))
    loaded_model = load_model(spark, str(tmp_path))
    scores_df = score_documents(
        with_colliding_columns(documents(spark, rows), "score"), loaded_model
    )
    assert loaded_model.n_buckets > 1
    assert_same_scores(collect_records(scores_df), rows, reference)


def test_bigram_model_outperforms_unigram_baseline_on_sample_corpus(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")]
    reference = ReferenceKatz(
        [text for doc_id, text in rows if zlib.crc32(b"%d" % doc_id) % 5 != 1], 2
    )
    records = collect_records(language_model_scores(spark, sample_dir))
    assert_same_scores(records, rows, reference)
    assert {record["train_tokens"] for record in records} == {
        reference.after[()].total()
    }
    assert (
        sum(row["score"] - row["base_score"] for row in records if row["held_out"]) > 0
    )


def test_fit_and_score_handle_empty_input(spark):
    model = fit_katz(documents(spark, []))
    assert collect_records(score_documents(documents(spark, []), model)) == []
    [record] = collect_records(
        score_documents(documents(spark, [(1, "new", None)]), model)
    )
    assert list(record.values()) == [1, 2, 0, 0, 0]
