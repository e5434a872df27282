"""Rule-based detection of likely duplicates in the identity registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.names import plain_name, swap_day_and_month
from cloakroom.operators.similarity import edit_distance_join
from cloakroom.operators.skew import lookup_join
from cloakroom.runtime.sizes import materialize_for_size_estimate
from cloakroom.runtime.workspace import materialize
from cloakroom.schemas import IDENTITY_COLUMNS
from cloakroom.sources.inputs import read_table

# Maximum edit distance at which one name is considered a typo of another.
MAX_TYPOS = 2


def spelling_duplicate_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registry entries that differ from another only in case, whitespace or accents.

    Exact matching treats these as distinct, so a group with several IDs is one person registered
    more than once.
    """
    registry = read_table(spark, data_dir, "identity_registry")
    entries = materialize(registry.withColumn("plain_name", plain_name(F.col("name"))))
    match_keys = ["plain_name", "dob"]
    duplicate_groups = materialize_for_size_estimate(
        entries.groupBy(*match_keys)
        .agg(F.count("*").alias("group_size"), F.count_distinct("uuid").alias("n_ids"))
        .where(F.col("group_size") > 1)
    )
    return lookup_join(entries, duplicate_groups, match_keys, "inner").select(
        *IDENTITY_COLUMNS, "uuid", "plain_name", "group_size", "n_ids"
    )


def find_near_duplicates(registry: DataFrame) -> DataFrame:
    """Return all entry pairs with different IDs and a name typo or swapped birth day and month.

    Matching runs on distinct lowercase names, and only the matches are joined back to the entries.
    """
    normalized = registry.select(
        F.col("dob").alias("group"),
        F.lower("name").alias("text"),
        F.struct("uuid", *IDENTITY_COLUMNS).alias("entry"),
    )
    left, right = F.col("one"), F.col("other")
    # A name matched with itself produces each of its entry pairs in both orders.
    is_self_match = (F.col("distance") == 0) & (F.col("reason") == "name")
    pairs = _candidate_spellings(normalized)
    for *join_keys, entry_column in ("dob_2", "text_2", "other"), (
        "dob_1",
        "text_1",
        "one",
    ):
        entries = normalized.toDF(*join_keys, entry_column)
        pairs = lookup_join(pairs, entries, join_keys, "inner", costly_rows=True)
    pairs = pairs.where(
        (left["uuid"] != right["uuid"]) & (~is_self_match | (left < right))
    )
    sides = {"a": F.least(left, right), "b": F.greatest(left, right)}
    pair_columns = [
        entry[column].alias(f"{column}_{side}")
        for side, entry in sides.items()
        for column in [*IDENTITY_COLUMNS, "uuid"]
    ]
    return pairs.select(*pair_columns, "distance", "reason")


def _candidate_spellings(normalized: DataFrame) -> DataFrame:
    """Pair each birth date and name with its candidate variants, which may not be registered."""
    dob, name = F.col("group"), F.col("text")
    typo_pairs = edit_distance_join(normalized, None, MAX_TYPOS).select(
        dob, "probe", dob, "entry", "distance", F.lit("name")
    )
    case_variant_pairs = (
        normalized.groupBy(dob, name)
        .agg(F.count_distinct("entry.uuid").alias("n_ids"))
        .where(F.col("n_ids") > 1)
        .select(dob, name, dob, name, F.lit(0), F.lit("name"))
    )
    swapped_date_pairs = (
        normalized.where(dob < swap_day_and_month(dob))
        .select(dob, name)
        .distinct()
        .select(dob, name, swap_day_and_month(dob), name, F.lit(0), F.lit("dob"))
    )
    candidates = typo_pairs.union(case_variant_pairs).union(swapped_date_pairs)
    return candidates.toDF("dob_1", "text_1", "dob_2", "text_2", "distance", "reason")


def near_duplicate_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of registry entries with different IDs that likely refer to the same person.

    `reason` is `name` for the same birth date with names at most two edits apart, and `dob` for the
    same name with day and month swapped. Matching is case-insensitive.
    """
    return find_near_duplicates(read_table(spark, data_dir, "identity_registry"))
