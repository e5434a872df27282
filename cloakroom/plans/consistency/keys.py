"""Key integrity checks: primary key uniqueness and one-to-one mapping between people and IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.ids import encode_identity
from cloakroom.operators.records import extract_valid_records
from cloakroom.operators.skew import lookup_join
from cloakroom.runtime.sizes import materialize_for_size_estimate
from cloakroom.runtime.workspace import materialize
from cloakroom.schemas import IDENTITY_COLUMNS
from cloakroom.sources.inputs import read_messages, read_table


def find_duplicate_keys(
    df: DataFrame, keys: list[str], count_col: str = "n_rows"
) -> DataFrame:
    """Return the keys that appear in more than one row, with their row counts."""
    return (
        df.groupBy(*keys).agg(F.count("*").alias(count_col)).where(F.col(count_col) > 1)
    )


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary keys that would be duplicated if pending messages were appended, not merged.

    A new person with multiple messages would violate the registry's primary key, and a patient with
    more than one row would violate the public store's.
    """
    counts_per_person = (
        extract_valid_records(read_messages(spark, data_dir))
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.count_distinct("msg_id").alias("n_rows"))
        .join(
            read_table(spark, data_dir, "identity_registry"), IDENTITY_COLUMNS, "left"
        )
    )
    pending_counts = counts_per_person.select(
        F.when(F.col("uuid").isNull(), "registry").otherwise("public").alias("store"),
        F.coalesce("uuid", encode_identity(F.col("name"), F.col("dob"))).alias(
            "key_text"
        ),
        "n_rows",
    )
    public = read_table(spark, data_dir, "public_records")
    return (
        pending_counts.union(public.select(F.lit("public"), "uuid", F.lit(1)))
        .groupBy("store", "key_text")
        .agg(F.sum("n_rows").alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )


def check_ids_one_to_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person-to-ID mappings that are not one-to-one.

    Multiple IDs for one person split their history, and a shared ID mixes several histories.
    """
    master = read_table(spark, data_dir, "master_records").select(
        *IDENTITY_COLUMNS, "uuid", "msg_id"
    )
    registry = read_table(spark, data_dir, "identity_registry")
    mappings = materialize(
        master.unionByName(registry, allowMissingColumns=True)
        .groupBy(*IDENTITY_COLUMNS, "uuid")
        .agg(
            F.bool_or(F.col("msg_id").isNull()).alias("in_registry"),
            F.count_distinct("msg_id").alias("n_records"),
        )
    )
    multi_id_people = materialize_for_size_estimate(
        find_duplicate_keys(mappings, IDENTITY_COLUMNS, "n_ids")
    )
    shared_ids = materialize_for_size_estimate(
        find_duplicate_keys(mappings, ["uuid"], "n_identities")
    )
    with_id_counts = lookup_join(mappings, multi_id_people, IDENTITY_COLUMNS)
    return (
        lookup_join(with_id_counts, shared_ids, ["uuid"], costly_rows=True)
        .dropna(how="all", subset=["n_ids", "n_identities"])
        .fillna(1, subset=["n_ids", "n_identities"])
        .select(
            *IDENTITY_COLUMNS,
            "uuid",
            "n_ids",
            "n_identities",
            "in_registry",
            "n_records"
        )
    )
