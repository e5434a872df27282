"""Suggest registry matches for unregistered identities using fuzzy name matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.operators.identity import (
    attach_ids,
    filter_requests_by_kind,
    find_unregistered,
)
from cloakroom.operators.records import extract_valid_records
from cloakroom.operators.similarity import edit_distance_join, nearest_by_trigrams
from cloakroom.operators.skew import lookup_join
from cloakroom.plans.linkage.duplicates import MAX_TYPOS
from cloakroom.runtime.workspace import materialize
from cloakroom.schemas import IDENTITY_COLUMNS
from cloakroom.sources.inputs import read_messages, read_table


def suggest_matches(identities: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each identity's candidate count and closest name match, blocking on birth date."""
    match_keys = {"group": F.col("dob"), "text": F.lower("name")}
    identities = materialize(identities).withColumns(match_keys)
    registry_names = (
        registry.withColumns(match_keys)
        .groupBy(*match_keys)
        .agg(
            F.count("*").alias("n_entries"),
            F.min(F.struct("name", "uuid")).alias("first"),
        )
    )
    suggestions = (
        edit_distance_join(identities, registry_names, MAX_TYPOS)
        .join(registry_names.withColumnRenamed("text", "entry"), ["group", "entry"])
        .groupBy("group", F.col("probe").alias("text"))
        .agg(
            F.sum("n_entries").alias("n_candidates"),
            F.min(F.struct("distance", "first.name", "first.uuid")).alias("best"),
        )
    )
    return identities.join(suggestions, list(match_keys), "left").select(
        *IDENTITY_COLUMNS,
        F.zeroifnull("n_candidates").alias("n_candidates"),
        F.col("best.name").alias("match_name"),
        F.col("best.uuid").alias("match_uuid"),
        "best.distance",
    )


def suggest_matches_for_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a registry match for each unregistered identity before new IDs are assigned.

    Candidates have the same birth date and a name within two edits, ignoring case.
    """
    registry = read_table(spark, data_dir, "identity_registry")
    records = extract_valid_records(read_messages(spark, data_dir))
    return suggest_matches(find_unregistered(records, registry), registry)


def approx_nearest_name(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.6
) -> DataFrame:
    """Return the most similar registered name for each unmatched lookup, regardless of birth date.

    Similarity is the Jaccard index of the names' trigrams. The returned similarity is exact, but the
    search is approximate and in rare cases misses a closer name.
    """
    registry = read_table(spark, data_dir, "identity_registry")
    requests = filter_requests_by_kind(
        read_table(spark, data_dir, "access_requests"), "lookup"
    )
    lookups = requests.select("request_id", *IDENTITY_COLUMNS).where(
        F.col("name").isNotNull()
    )
    unmatched = materialize(
        attach_ids(lookups, registry, "left_anti").select(
            "request_id", F.lower("name").alias("text")
        )
    )
    registry_names = registry.groupBy(F.lower("name").alias("text")).agg(
        F.min("name").alias("match_name")
    )
    nearest = lookup_join(
        materialize(nearest_by_trigrams(unmatched, registry_names, min_similarity)),
        registry_names.withColumnRenamed("text", "entry"),
        ["entry"],
    )
    matches = materialize(
        nearest.select(F.col("probe").alias("text"), "match_name", "similarity")
    )
    return lookup_join(unmatched, matches, ["text"]).drop("text")
