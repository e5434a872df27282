"""Ingest steps that write to a working copy of each store and read the result back."""

from pyspark.sql import DataFrame, SparkSession

from cloakroom.functions.ids import new_uuid
from cloakroom.operators.identity import anonymize
from cloakroom.operators.latest import latest_per_key
from cloakroom.operators.records import RECORD_COLUMNS, extract_valid_records
from cloakroom.plans.intake.backfill import DEMO_SECRET_KEY, backfill
from cloakroom.plans.steps.matching import assign_uuid
from cloakroom.runtime.workspace import cached
from cloakroom.schemas import IDENTITY_COLUMNS
from cloakroom.sources.inputs import read_messages
from cloakroom.sources.stores import open_working_stores


def sink_registry_append(
    spark: SparkSession, data_dir: str, secret_key: bytes = DEMO_SECRET_KEY
) -> DataFrame:
    """Append the new identities from the pending messages and return the updated registry."""
    registry = open_working_stores(spark, data_dir, "identity_registry").registry
    registry.append(assign_uuid(spark, data_dir, secret_key))
    return registry.read()


def sink_public_new(
    spark: SparkSession, data_dir: str, secret_key: bytes = DEMO_SECRET_KEY
) -> DataFrame:
    """Register each new identity, upsert its public record and return the updated public store."""
    stores = open_working_stores(spark, data_dir, "identity_registry", "public_records")
    records = extract_valid_records(read_messages(spark, data_dir))
    unregistered = latest_per_key(records, IDENTITY_COLUMNS).join(
        stores.registry.read(), IDENTITY_COLUMNS, "left_anti"
    )
    with cached(
        unregistered.withColumn("uuid", new_uuid(secret_key))
    ) as records_with_ids:
        stores.registry.append(records_with_ids)
        stores.public.upsert(anonymize(records_with_ids))
    return stores.public.read()


def sink_master_audit(
    spark: SparkSession, data_dir: str, secret_key: bytes = DEMO_SECRET_KEY
) -> DataFrame:
    """Backfill the pending messages into an empty master store and return its audit records."""
    stores = open_working_stores(spark, data_dir, "identity_registry")
    backfill(read_messages(spark, data_dir), stores, secret_key)
    return stores.master.read().select(*RECORD_COLUMNS, "uuid")
