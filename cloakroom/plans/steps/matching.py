"""Ingest steps that match validated records to their pseudonyms."""

from pyspark.sql import DataFrame, SparkSession

from cloakroom.operators.identity import (
    anonymize,
    attach_ids,
    distinct_identities,
    identity_links,
    issue_ids,
    find_registered,
    find_unregistered,
)
from cloakroom.operators.records import extract_valid_records
from cloakroom.plans.intake.backfill import DEMO_SECRET_KEY
from cloakroom.schemas import CONTENT_COLUMNS, PUBLIC_COLUMNS
from cloakroom.sources.inputs import read_messages, read_table


def _read_records_and_registry(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    records = extract_valid_records(read_messages(spark, data_dir))
    return records.select("msg_id", *CONTENT_COLUMNS), read_table(
        spark, data_dir, "identity_registry"
    )


def distinct_identity_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct identities in the valid messages."""
    return distinct_identities(extract_valid_records(read_messages(spark, data_dir)))


def join_semi_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry entries that match a valid message."""
    return find_registered(*_read_records_and_registry(spark, data_dir))


def filter_new_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid messages whose identity is not in the registry."""
    records, registry = _read_records_and_registry(spark, data_dir)
    unmatched = attach_ids(records.distinct(), registry, "left_anti", costly_rows=True)
    return unmatched.select(*records.columns)


def filter_known_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid messages whose identity is registered, with the ID attached."""
    records, registry = _read_records_and_registry(spark, data_dir)
    matched = attach_ids(records.distinct(), registry, "inner", costly_rows=True)
    return matched.select(*records.columns, "uuid")


def assign_uuid(
    spark: SparkSession, data_dir: str, secret_key: bytes = DEMO_SECRET_KEY
) -> DataFrame:
    """Return the deterministic ID that each unregistered identity would be assigned."""
    return issue_ids(
        find_unregistered(*_read_records_and_registry(spark, data_dir)), secret_key
    )


def project_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the audit records to their identity-to-ID mappings."""
    return identity_links(read_table(spark, data_dir, "master_records"))


def project_anonymized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each distinct audit record to its public columns: ID and color."""
    master = read_table(spark, data_dir, "master_records")
    return anonymize(master.select("msg_id", *PUBLIC_COLUMNS).distinct())
