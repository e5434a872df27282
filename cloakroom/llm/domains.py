"""Text domain classification using naive Bayes over hashed word features."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.draws import hash_randint
from cloakroom.llm.support.words import Words, split_words, make_text_udf, chunk_texts

# Together, these two constants bound the model size.
MAX_DOMAINS = 128
_N_FEATURES = 2**16

_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    domains: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of `n_tokens` (word count) and `posteriors` (in `domains` order).

        Words violate the naive Bayes independence assumption, so the log-likelihood is divided by
        the square root of the word count. A text with no words gets the priors.
        """
        return make_text_udf(self._predict, "n_tokens long, posteriors array<double>")(
            text
        )

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        words = split_words(texts)
        features = _hash_features(words)
        text_indices = words.owners()
        n_words = words.counts()
        logits = np.tile(self.log_priors, (len(texts), 1))
        for domain_index, log_likelihood in enumerate(self.log_likelihoods):
            scores = np.bincount(text_indices, log_likelihood[features], len(texts))
            logits[:, domain_index] += scores / np.sqrt(np.maximum(n_words, 1))
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        posteriors = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(self.domains),
            (exp_logits / exp_logits.sum(axis=1, keepdims=True)).ravel(),
        )
        return pa.StructArray.from_arrays(
            [n_words, posteriors], ["n_tokens", "posteriors"]
        )


def fit_domain_classifier(
    labelled_df: DataFrame, domain_col: str, examples_per_domain: int = 5_000
) -> DomainClassifier:
    """Train a classifier that predicts the label in `domain_col` from the `text` column.

    About `examples_per_domain` rows per domain are sampled by hash; smaller domains are used in
    full. Rows with a null label are ignored. If no rows remain, the classifier has no domains.
    """
    examples = labelled_df.select(
        F.col(domain_col).cast("string").alias("domain"), "doc_id", "text"
    )
    examples = examples.dropna(subset="domain")
    domain_sizes = dict(
        examples.groupBy("domain").count().orderBy("domain").take(MAX_DOMAINS + 1)
    )
    if len(domain_sizes) > MAX_DOMAINS:
        raise ValueError(f"{domain_col} names more than {MAX_DOMAINS} domains")
    counts = np.full((len(domain_sizes), _N_FEATURES), _SMOOTHING)
    if domain_sizes:
        domain_index = F.array_position(F.lit(list(domain_sizes)), F.col("domain")) - 1
        size = F.lit(list(domain_sizes.values()))[domain_index]
        is_sampled = (
            hash_randint(size, F.struct("doc_id", "text"), 0, "example")
            < examples_per_domain
        )
        feature_counts = (
            examples.where(is_sampled)
            .select(domain_index.alias("domain"), "text")
            .mapInArrow(_count_features, "cell long, count long")
            .groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts.ravel()[feature_counts["cell"].to_numpy()] += feature_counts[
            "count"
        ].to_numpy()
    log_likelihoods = np.log(counts / counts.sum(axis=1, keepdims=True))
    return DomainClassifier(
        list(domain_sizes), np.log(list(domain_sizes.values())), log_likelihoods
    )


def _hash_features(words: Words) -> np.ndarray:
    return (words.vocabulary_hashes() % _N_FEATURES).astype(np.int64)[words.codes]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_texts(batch["text"]):
            words = split_words(batch["text"][chunk])
            domains = batch["domain"][chunk].to_numpy()[words.owners()]
            counts = np.bincount(domains * _N_FEATURES + _hash_features(words))
            yield pa.record_batch(
                {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}
            )
