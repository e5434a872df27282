"""Unsupervised record linkage within the registry, using the Fellegi-Sunter model (1969).

Each pair of entries has an agreement pattern: its name and birth date agreement levels. The match
weight is the log2 ratio of the pattern's probability among matches (m) and non-matches (u).

- u for dates is computed exactly from the birth date frequencies.
- u for names is estimated from random blocks: the same candidate search, blocked on random groups
  of entries instead of birth dates, so any agreement it finds is coincidental.
- m and the number of true matches are fitted to the excess over chance by expectation
  maximization (EM).

Spark generates and counts the pairs. Only the sixteen pattern counts are collected for the fit.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.agreement import (
    classify_date_match,
    date_blocking_key,
    name_agreement,
)
from cloakroom.functions.ids import decode_identity, encode_identity
from cloakroom.functions.names import tokenize_name, plain_name
from cloakroom.operators.components import connected_components
from cloakroom.operators.similarity import edit_distance_join
from cloakroom.operators.skew import lookup_join
from cloakroom.plans.linkage.duplicates import MAX_TYPOS
from cloakroom.runtime.sizes import repartition_if_small
from cloakroom.runtime.workspace import materialize, side_by_side
from cloakroom.schemas import IDENTITY_COLUMNS
from cloakroom.sources.inputs import read_table

NAME_LEVELS = ["same", "one_edit", "two_edits", "contained"]
DATE_LEVELS = ["same", "swapped", "century", "placeholder"]

_PATTERN_COLUMNS = ["name_agreement", "dob_agreement"]

# A date this frequent is treated as a placeholder for "unknown" and gets its own agreement level.
_PLACEHOLDER_SHARE = 0.005
_PLACEHOLDER_MIN_ENTRIES = 20

_DECOY_GROUP_SIZE = 64
_EM_STEPS = 200

# Additive smoothing, so that no estimate is exactly zero.
_SMOOTHING = 0.5


@dataclass(frozen=True)
class _LinkageModel:
    entries: DataFrame
    pairs: DataFrame
    weights: DataFrame


def _train_linkage_model(registry: DataFrame) -> _LinkageModel:
    """Group entries into forms (birth date and name tokens), pair the forms, and fit weights."""
    spark = registry.sparkSession
    normalized_name = F.array_join(tokenize_name(plain_name(F.col("name"))), " ")
    entries = materialize(
        repartition_if_small(registry).withColumn("text", normalized_name)
    )
    entries = entries.withColumn("form", encode_identity(F.col("text"), F.col("dob")))
    # A name with no significant tokens cannot be matched.
    named_entries = entries.where(F.col("text") != "")

    n_entries = named_entries.count()
    n_random_blocks = max(math.ceil(n_entries / _DECOY_GROUP_SIZE), 1)
    dob_counts = named_entries.groupBy("dob").count()
    placeholder_threshold = max(
        _PLACEHOLDER_SHARE * n_entries, _PLACEHOLDER_MIN_ENTRIES
    )
    frequent_dates = dob_counts.where(F.col("count") >= placeholder_threshold).select(
        F.unix_date("dob")
    )
    placeholders = [day for (day,) in frequent_dates.collect()]

    pairs, comparisons = side_by_side(
        spark,
        lambda: materialize(
            _with_agreement_patterns(
                _find_similar_form_pairs(named_entries, n_random_blocks), placeholders
            )
        ),
        lambda: _count_pairs_by_date_level(dob_counts, placeholders),
    )
    comparisons["all"] = n_entries * (n_entries - 1) / 2
    n_unrelated = comparisons["all"] - sum(
        comparisons.get(level, 0) for level in DATE_LEVELS
    )
    comparisons["different"] = n_unrelated / n_random_blocks
    pattern_counts = pairs.groupBy(*_PATTERN_COLUMNS).agg(F.sum("n_pairs")).collect()
    weights = _fit_match_weights(
        {(name, dob): n for name, dob, n in pattern_counts}, comparisons
    )
    return _LinkageModel(entries, pairs, spark.createDataFrame(weights))


def _find_similar_form_pairs(entries: DataFrame, n_random_blocks: int) -> DataFrame:
    """Return pairs of forms `a` and `b` with similar names in the same date or random block."""
    random_block = -1 - F.pmod(F.xxhash64("form"), F.lit(n_random_blocks))
    forms = materialize(
        entries.groupBy("form", "dob", "text")
        .agg(F.count("*").alias("n_entries"))
        .withColumn(
            "group", F.explode(F.array(date_blocking_key(F.col("dob")), random_block))
        )
        .select("group", "text", F.struct("form", "n_entries").alias("side"))
    )
    fuzzy_matches = (
        edit_distance_join(forms, None, MAX_TYPOS)
        .join(forms.toDF("group", "probe", "a"), ["group", "probe"])
        .join(forms.toDF("group", "entry", "b"), ["group", "entry"])
    )
    return (
        fuzzy_matches.select("a", "b")
        .union(_find_name_variant_pairs(forms))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _find_name_variant_pairs(forms: DataFrame) -> DataFrame:
    """Return pairs in which the name of `b` is a reordered or shortened variant of that of `a`.

    A variant has all tokens, the first two, or the first and last, in any order. Shortened variants
    join only to full names, so long names are never paired just for sharing a prefix.
    """

    def sorted_token_key(tokens: Column) -> Column:
        return F.array_join(F.sort_array(tokens), " ")

    tokens = F.split("text", " ")
    first_and_last = F.array(F.element_at(tokens, 1), F.element_at(tokens, -1))
    variants = F.array_distinct(
        F.array(*map(sorted_token_key, [tokens, F.slice(tokens, 1, 2), first_and_last]))
    )
    pairs = lookup_join(
        forms.select(
            "group", F.explode(variants).alias("words"), F.col("side").alias("a")
        ),
        forms.select(
            "group", sorted_token_key(tokens).alias("words"), F.col("side").alias("b")
        ),
        ["group", "words"],
        "inner",
    )
    return pairs.where((F.col("a") != F.col("b")) | (F.col("a.n_entries") > 1)).select(
        "a", "b"
    )


def _with_agreement_patterns(pairs: DataFrame, placeholders: list[int]) -> DataFrame:
    """Return each form pair's agreement pattern and the number of entry pairs it represents."""
    name_a, dob_a = decode_identity(F.col("a.form"))
    name_b, dob_b = decode_identity(F.col("b.form"))
    n_a = F.col("a.n_entries")
    n_b = F.col("b.n_entries")
    return pairs.select(
        F.col("a.form").alias("a"),
        F.col("b.form").alias("b"),
        name_agreement(F.split(name_a, " "), F.split(name_b, " ")).alias(
            "name_agreement"
        ),
        _date_level(dob_a, dob_b, placeholders).alias("dob_agreement"),
        F.when(F.col("a") == F.col("b"), n_a * (n_a - 1) / 2)
        .otherwise(n_a * n_b)
        .alias("n_pairs"),
    )


def _date_level(dob_a: Column, dob_b: Column, placeholders: list[int]) -> Column:
    is_placeholder = (dob_a == dob_b) & F.unix_date(dob_a).isin(placeholders)
    return F.when(is_placeholder, "placeholder").otherwise(
        classify_date_match(dob_a, dob_b)
    )


def _count_pairs_by_date_level(
    dob_counts: DataFrame, placeholders: list[int]
) -> dict[str, float]:
    """Count the entry pairs at each date agreement level.

    The self-join is over distinct dates rather than entries, with at most 200 per blocking key.
    """
    keyed = dob_counts.select(
        date_blocking_key(F.col("dob")), "dob", F.col("count").cast("double")
    )
    dob_a, dob_b = F.col("dob_a"), F.col("dob_b")
    n_pairs = F.col("n_a") * (F.col("n_b") - (dob_a == dob_b).cast("int")) / 2
    return dict(
        keyed.toDF("key", "dob_a", "n_a")
        .join(keyed.toDF("key", "dob_b", "n_b"), "key")
        .groupBy(_date_level(dob_a, dob_b, placeholders))
        .agg(F.sum(n_pairs))
        .collect()
    )


def _fit_match_weights(
    pattern_counts: dict[tuple[str, str], float], comparisons: dict[str, float]
) -> pa.Table:
    counts = np.array(
        [
            [pattern_counts.get((name, dob), 0) for dob in DATE_LEVELS]
            for name in NAME_LEVELS
        ]
    )
    random_pairs = np.array(
        [pattern_counts.get((name, "different"), 0) for name in NAME_LEVELS]
    )
    date_pairs = (
        np.array([comparisons.get(level, 0) for level in DATE_LEVELS]) + _SMOOTHING
    )
    u_name = (random_pairs + _SMOOTHING) / (comparisons["different"] + 1)
    u_date = date_pairs / (comparisons["all"] + 1)
    expected_non_matches = np.outer(u_name, date_pairs)

    probability = np.full(counts.shape, 0.5)
    for _ in range(_EM_STEPS):
        matches = counts * probability + _SMOOTHING / counts.size
        m_name = matches.sum(axis=1) / matches.sum()
        m_date = matches.sum(axis=0) / matches.sum()
        expected_matches = matches.sum() * np.outer(m_name, m_date)
        probability = expected_matches / (expected_matches + expected_non_matches)

    name, dob = np.indices(counts.shape).reshape(2, -1)
    return pa.table(
        {
            "name_agreement": np.take(NAME_LEVELS, name),
            "dob_agreement": np.take(DATE_LEVELS, dob),
            "n_pairs": counts.ravel().astype(np.int64),
            "n_by_chance": expected_non_matches.ravel(),
            "name_weight": np.log2(m_name / u_name)[name],
            "dob_weight": np.log2(m_date / u_date)[dob],
            "match_probability": probability.ravel(),
        }
    )


def learn_agreement_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the match weights, in bits, of the registry's name and date agreement patterns."""
    return _train_linkage_model(
        read_table(spark, data_dir, "identity_registry")
    ).weights


def learn_registry_linkage(
    spark: SparkSession, data_dir: str, min_probability: float = 0.9
) -> DataFrame:
    """Cluster all registry entries into probable persons, each labelled by its minimum identity.

    `match_probability` and `match_weight` come from the entry's strongest link, if it has one.
    The registered IDs are not used for linkage, so they can be used to validate the result.
    """
    model = _train_linkage_model(read_table(spark, data_dir, "identity_registry"))
    weight = (F.col("name_weight") + F.col("dob_weight")).alias("match_weight")
    accepted_patterns = model.weights.where(
        F.col("match_probability") >= min_probability
    ).select(*_PATTERN_COLUMNS, F.struct("match_probability", weight).alias("link"))
    links = lookup_join(model.pairs, accepted_patterns, _PATTERN_COLUMNS, "inner")
    components = connected_components(links.select("a", "b")).withColumnRenamed(
        "node", "form"
    )
    linked_forms = materialize(
        links.select(F.explode(F.array("a", "b")).alias("form"), "link")
        .groupBy("form")
        .agg(F.max("link").alias("link"))
        .join(components, "form")
    )
    person_key = F.coalesce("component", encode_identity(F.col("name"), F.col("dob")))
    members = materialize(
        lookup_join(model.entries, linked_forms, ["form"]).select(
            *IDENTITY_COLUMNS, "uuid", person_key.alias("person"), "link"
        )
    )
    clusters = members.groupBy("person").agg(
        F.min(F.struct(*IDENTITY_COLUMNS)).alias("first"),
        F.count("*").alias("person_size"),
    )
    return lookup_join(members, clusters, ["person"]).select(
        *IDENTITY_COLUMNS,
        "uuid",
        F.col("first.name").alias("person_name"),
        F.col("first.dob").alias("person_dob"),
        "person_size",
        "link.*",
    )
