"""Resample a corpus to target domain weights using soft domain assignments.

A document with `t` tokens, posteriors `p` and sampling rate `r` is expected to contribute
`r * t * p` tokens to the domains. Projected gradient descent fits the rates to minimize the squared
error between these totals and the targets. Each step updates a rate by the dot product of `p` and a
vector shared by all documents, so the rates are never materialized: each pass recomputes them from
the previous steps and returns one total per domain.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.draws import hash_randint
from cloakroom.llm.domains import DomainClassifier
from cloakroom.llm.support.frames import (
    select_with_original_row,
    with_non_inlined_columns,
    restored,
    stored,
)

_MAX_STEPS = 50

# Stop when the largest per-domain residual or change is within this fraction of all target tokens.
_TOLERANCE = 1e-4

_SAMPLING_RESOLUTION = 2**30


def fit_sampling_rates(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    size: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Fit sampling rates and add `n_tokens`, per-domain `posteriors`, `rate` and `n_copies`.

    The target is `size` times the corpus token count, split across domains by `weights`. Rates are
    clipped to [0, `max_rate`], so infeasible targets are approximated as closely as possible.
    Domains missing from `weights` get a weight of 0. Weights for domains unknown to the classifier
    are ignored; if none remain, rates are uniform. `n_copies` is the rate stochastically rounded
    using a hash of `doc_id` and `text`, so duplicate rows get the same count.

    Null or empty texts have no tokens and get a rate based on the priors. Long texts are not
    truncated. Null IDs are sampled like any other ID. Other columns are preserved unless an output
    column has the same name. Empty input returns an empty result.
    """
    if min(size, max_rate, *weights.values()) < 0:
        raise ValueError("weights, size and the greatest rate cannot be negative")
    initial_rate = min(size, max_rate)
    domain_weights = np.array(
        [weights.get(domain, 0.0) for domain in classifier.domains], float
    )
    membership = classifier.predict(F.col("text")).alias("membership")
    steps = []
    if domain_weights.any():
        memberships = stored(documents.select(membership).select("membership.*"))
        steps = _run_gradient_descent(
            memberships,
            size * domain_weights / domain_weights.sum(),
            initial_rate,
            max_rate,
        )

    uniform_draw = (
        hash_randint(_SAMPLING_RESOLUTION, F.struct("doc_id", "text"), seed, "mix")
        / _SAMPLING_RESOLUTION
    )
    df = select_with_original_row(
        documents, membership, uniform_draw.alias("draw")
    ).select("*", "membership.*")
    domain_names = F.lit(classifier.domains).cast("array<string>")
    df = with_non_inlined_columns(
        df, rate=_sampling_rate(steps, initial_rate, max_rate)
    ).withColumns(
        {
            "n_copies": F.floor(F.col("rate") + F.col("draw")),
            "posteriors": F.map_from_arrays(domain_names, "posteriors"),
        }
    )
    return restored(df, "n_tokens", "posteriors", "rate", "n_copies")


def mix_documents(
    documents: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    size: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Return each input row `n_copies` times, as computed by `fit_sampling_rates`."""
    df = select_with_original_row(documents, "doc_id", "text")
    rates_df = fit_sampling_rates(df, classifier, weights, size, max_rate, seed)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("n_copies").cast("int")))
    return restored(rates_df.select("carried", copies))


def _run_gradient_descent(
    memberships: DataFrame,
    target_fractions: np.ndarray,
    initial_rate: float,
    max_rate: float,
) -> list[np.ndarray]:
    """Return the update steps that move uniform rates toward the per-domain token targets.

    Residuals are preconditioned with the pseudoinverse of the domain overlap matrix. This makes a
    step size of 1 safe, and the fit converges in one step unless a rate is clipped.
    """
    posteriors = F.col("posteriors")
    n_domains = len(target_fractions)
    outer_product = F.transform(
        posteriors, lambda p: F.transform(posteriors, lambda q: p * q)
    )
    overlap = _token_weighted_sums(
        memberships, F.flatten(outer_product), n_domains**2
    ).reshape(n_domains, -1)
    targets = target_fractions * overlap.sum()
    totals = initial_rate * overlap.sum(axis=1)
    preconditioner = np.linalg.pinv(overlap, rcond=1e-9, hermitian=True)
    steps: list[np.ndarray] = []
    while len(steps) < _MAX_STEPS:
        steps.append(preconditioner @ (targets - totals))
        rates_df = with_non_inlined_columns(
            memberships, rate=_sampling_rate(steps, initial_rate, max_rate)
        )
        weighted_posteriors = F.transform(posteriors, lambda p: p * F.col("rate"))
        prev_totals = totals
        totals = _token_weighted_sums(rates_df, weighted_posteriors, n_domains)
        max_residual = np.abs(totals - targets).max()
        max_change = np.abs(totals - prev_totals).max()
        if min(max_residual, max_change) <= _TOLERANCE * targets.sum():
            break
    return steps


def _sampling_rate(
    steps: list[np.ndarray], initial_rate: float, max_rate: float
) -> Column:
    def apply_step(rate: Column, step: Column) -> Column:
        deltas = F.zip_with("posteriors", step, lambda p, delta: p * delta)
        updated_rate = F.aggregate(deltas, rate, lambda acc, delta: acc + delta)
        return F.least(F.greatest(updated_rate, F.lit(0.0)), F.lit(float(max_rate)))

    steps_array = F.array(*map(F.lit, steps)).cast("array<array<double>>")
    return F.aggregate(steps_array, F.lit(float(initial_rate)), apply_step)


def _token_weighted_sums(
    memberships: DataFrame, values: Column, length: int
) -> np.ndarray:
    """Sum an array column element-wise over all documents, weighted by token count."""
    sums = np.zeros(length)
    exploded = memberships.select(
        "n_tokens", F.posexplode(values).alias("place", "value")
    )
    totals = exploded.groupBy("place").agg(F.sum(F.col("n_tokens") * F.col("value")))
    for index, total in totals.collect():
        sums[index] = total
    return sums
