"""Batch inserts into the registry, outside the streaming ingest. Registered IDs are immutable."""

from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.ids import is_uuid
from cloakroom.operators.identity import attach_ids
from cloakroom.operators.latest import earliest_per_key
from cloakroom.runtime.workspace import cached
from cloakroom.schemas import IDENTITY_COLUMNS
from cloakroom.sources.inputs import read_table
from cloakroom.sources.stores import Registry, open_working_stores
from cloakroom.sources.tables import WriteConflictError

_MAX_ATTEMPTS = 100


def insert_if_absent(registry: Registry, entries: DataFrame) -> int:
    """Insert the unregistered entries and return their count. Expects one entry per identity.

    Safe to run concurrently with an ingest: the first writer to register an identity wins, and
    the other rereads the registry and retries.
    """
    for _ in range(_MAX_ATTEMPTS):
        commit_number = registry.next_number()
        existing = registry.entries_for(entries)
        new_entries = entries.join(existing, IDENTITY_COLUMNS, "left_anti").select(
            *IDENTITY_COLUMNS, "uuid"
        )
        with cached(new_entries), suppress(WriteConflictError):
            if n_new := new_entries.count():
                with registry.prepare_entries(
                    new_entries, commit_number
                ) as pending_write:
                    pending_write.commit()
            return n_new
    raise WriteConflictError(
        "the entries keep clashing with each other or with another writer's"
    )


def preregister(registry: Registry, preregistrations: DataFrame) -> int:
    """Register preassigned IDs, using the first valid entry for each identity."""
    return insert_if_absent(registry, proposed_entries(preregistrations))


def proposed_entries(preregistrations: DataFrame) -> DataFrame:
    valid_entries = preregistrations.where(_is_usable()).withColumn(
        "uuid", F.lower("uuid")
    )
    return earliest_per_key(valid_entries, IDENTITY_COLUMNS, ["entry_id"])


def _is_usable() -> Column:
    is_complete = (
        F.col("name").isNotNull() & F.col("dob").isNotNull() & F.col("uuid").isNotNull()
    )
    return is_complete & is_uuid(F.col("uuid"))


def preregister_identities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the preregistrations into a copy of the registry and report each entry's outcome.

    An entry is `rejected` if it is incomplete or its ID is not a valid UUID, `skipped` if the
    identity already has an ID, and `inserted` otherwise.
    """
    entries = read_table(spark, data_dir, "preregistrations")
    stores = open_working_stores(
        spark, data_dir, "identity_registry", output_dir=output_dir
    )
    preregister(stores.registry, entries)

    inserted_entries = (
        entries.where(_is_usable())
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.min("entry_id").alias("inserted_by"))
        .join(
            read_table(spark, data_dir, "identity_registry"),
            IDENTITY_COLUMNS,
            "left_anti",
        )
    )
    updated_registry = stores.registry.read().join(
        inserted_entries, IDENTITY_COLUMNS, "left"
    )
    outcome = (
        F.when(~F.col("usable"), "rejected")
        .when(F.col("entry_id") == F.col("inserted_by"), "inserted")
        .otherwise("skipped")
    )
    flagged_entries = entries.select(
        "entry_id", *IDENTITY_COLUMNS, _is_usable().alias("usable")
    )
    return attach_ids(flagged_entries, updated_registry).select(
        "entry_id",
        outcome.alias("outcome"),
        F.when(F.col("usable"), F.col("uuid")).alias("stored_uuid"),
    )


def restore_lost_identities(registry: Registry, master: DataFrame) -> int:
    """Register each identity found only in the audit store under its earliest stored ID."""
    records = master.select(*IDENTITY_COLUMNS, "stored_ts", "msg_id", "uuid")
    return insert_if_absent(
        registry, earliest_per_key(records, IDENTITY_COLUMNS, ["stored_ts", "msg_id"])
    )


def rebuild_registry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restore missing identities in a copy of the registry and return it with a `restored` flag.

    No new IDs are generated, and the registry takes precedence when the two stores conflict.
    """
    stores = open_working_stores(
        spark, data_dir, "identity_registry", output_dir=output_dir
    )
    restore_lost_identities(
        stores.registry, read_table(spark, data_dir, "master_records")
    )
    original = read_table(spark, data_dir, "identity_registry").withColumnRenamed(
        "uuid", "earlier"
    )
    return (
        stores.registry.read()
        .join(original, IDENTITY_COLUMNS, "left")
        .select(*IDENTITY_COLUMNS, "uuid", F.col("earlier").isNull().alias("restored"))
    )
