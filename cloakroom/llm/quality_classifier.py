"""Score document quality with boosted trees over document-level text features.

All features are derived from the text. Scoring takes a single pass with no shuffle.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.llm.boosting import BoostedTrees, fit_trees
from cloakroom.llm.support.blocks import run_starts
from cloakroom.llm.support.words import (
    split_words,
    make_text_udf,
    window_hashes,
    window_starts,
)

# UTF-8 byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = {
    "small_letters": string.ascii_lowercase.encode(),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "log_words",
    "mean_word_length",
    "short_words",
    "long_words",
    "distinct_words",
    "commonest_word",
    "stuttered_words",
    "distinct_trigrams",
)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Train a classifier on document texts and `labels` (`doc_id`, `quality` of 0 or 1).

    At most `max_examples` labelled documents are sampled by ID hash, and their features are
    collected to the driver without the text. Labels with a null in either column are dropped, and
    multiple labels for a document are averaged. Duplicate rows count once. With no training
    examples, the model scores every text 0.5.
    """
    sample_key = F.xxhash64("doc_id")
    sampled_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .orderBy(sample_key)
        .limit(max_examples)
    )

    def extract_feature_lists(texts: pa.Array) -> pa.ListArray:
        offsets = np.arange(len(texts) + 1) * len(FEATURE_NAMES)
        return pa.ListArray.from_arrays(offsets, extract_text_features(texts).ravel())

    features = make_text_udf(extract_feature_lists, "array<double>")("text")
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(sample_key.alias("lot"), "label", features.alias("statistics"))
        .distinct()
        .orderBy("lot", "statistics")
        .limit(max_examples)
        .toArrow()
    )
    feature_matrix = (
        pc.list_flatten(examples["statistics"])
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_trees(
        feature_matrix, examples["label"].to_numpy(), n_trees, depth, learning_rate
    )


def score_quality(documents: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add or replace `score`, the predicted probability that the label is 1.

    Null texts are treated as empty, and long texts are not truncated. Identical texts get identical
    scores. Other columns are preserved and do not affect the score, even if null. Empty input
    returns an empty result.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return documents.withColumn("score", make_text_udf(score_batch, "double")("text"))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, in `FEATURE_NAMES` order. Empty texts yield all zeros."""
    encoded = texts.fill_null("").cast(pa.binary()).to_numpy(zero_copy_only=False)
    byte_counts = np.stack(
        [np.bincount(np.frombuffer(text, np.uint8), None, 256) for text in encoded]
    )
    n_bytes = np.maximum(byte_counts.sum(axis=1), 1)
    features = {
        name: byte_counts[:, list(byte_class)].sum(1) / n_bytes
        for name, byte_class in _BYTE_CLASSES.items()
    }

    words = split_words(texts)
    text_indices = words.owners()
    n_words = words.counts()
    lengths = pc.binary_length(words.vocabulary).to_numpy()[words.codes]
    bigram_starts = window_starts(words.bounds, 2)
    trigram_starts = window_starts(words.bounds, 3)
    trigram_hashes = window_hashes(words.codes.astype(np.uint64), 3)[trigram_starts]
    word_text_indices, word_counts = _count_codes_per_text(text_indices, words.codes)
    trigram_codes = pa.array(trigram_hashes).dictionary_encode().indices.to_numpy()
    trigram_text_indices, _ = _count_codes_per_text(
        text_indices[trigram_starts], trigram_codes
    )
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, word_text_indices, word_counts)

    def average_per_word(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts)) / np.maximum(n_words, 1)

    features |= {
        "log_words": np.log1p(n_words),
        "mean_word_length": average_per_word(text_indices, lengths),
        "short_words": average_per_word(text_indices, lengths <= 3),
        "long_words": average_per_word(text_indices, lengths >= 15),
        "distinct_words": average_per_word(word_text_indices),
        "commonest_word": top_word_counts / np.maximum(n_words, 1),
        "stuttered_words": average_per_word(
            text_indices[
                bigram_starts[
                    words.codes[bigram_starts] == words.codes[bigram_starts + 1]
                ]
            ]
        ),
        "distinct_trigrams": average_per_word(trigram_text_indices),
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def _count_codes_per_text(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count for each distinct (text, code) pair."""
    packed_keys = np.sort(text_indices << 32 | codes)
    starts = run_starts(packed_keys)
    return packed_keys[starts] >> 32, np.diff(starts, append=len(packed_keys))
