"""Batch ingestion jobs for backfilling a message archive and reprocessing quarantined messages."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.payloads import ISO_DATE
from cloakroom.operators.identity import attach_ids
from cloakroom.operators.records import ValidationRules, rejected, validate
from cloakroom.plans.intake.ingest import BatchReport, ingest_batch
from cloakroom.schemas import CONTENT_COLUMNS
from cloakroom.sources.inputs import read_messages, read_table
from cloakroom.sources.stores import Stores, open_working_stores

# For demos only: anyone who reads this file can recompute the IDs derived from this key.
DEMO_SECRET_KEY = b"\x01" * 64

# Allow longer colour values and month-first birth dates.
RELAXED_RULES = ValidationRules(
    max_color_length=30, date_formats=(ISO_DATE, "MM/dd/yyyy")
)


def backfill(archive: DataFrame, stores: Stores, secret_key: bytes) -> BatchReport:
    """Ingest an archive in one batch, deriving new IDs deterministically from `secret_key`.

    The backfill is idempotent: rerunning it on the same archive writes nothing.
    """
    return ingest_batch(archive, stores, secret_key=secret_key)


def backfill_public_store(
    spark: SparkSession,
    data_dir: str,
    secret_key: bytes = DEMO_SECRET_KEY,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill from the message archive and return each patient's pseudonym and current colour.

    Registered people keep their ID. New IDs are derived from `secret_key`, so a rerun produces the
    same rows.
    """
    stores = open_working_stores(
        spark, data_dir, "identity_registry", output_dir=output_dir
    )
    backfill(read_messages(spark, data_dir), stores, secret_key)
    return stores.public.read()


def reprocess_quarantined(
    stores: Stores, rules: ValidationRules = RELAXED_RULES
) -> BatchReport:
    """Re-ingest quarantined messages under `rules` and remove the valid ones from quarantine."""
    commit_number = stores.quarantine.next_number()
    messages = stores.quarantine.read().drop("reason")
    report = ingest_batch(messages, replace(stores, rules=rules))
    validated = validate(messages, rules)
    # This also completes a previous run that was interrupted after writing the records.
    if report.n_accepted or not validated.where(F.col("reason").isNull()).isEmpty():
        stores.quarantine.replace(rejected(validated), commit_number)
    return report


def replay_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid messages, replay them under relaxed rules, and report each outcome.

    The relaxed rules allow colours of up to 30 characters and month-first dates. `known_uuid` is
    the ID, if any, that the person in a recovered message had before the replay.
    """
    stores = open_working_stores(
        spark, data_dir, "identity_registry", output_dir=output_dir
    )
    if not stores.quarantine.is_written():
        stores.quarantine.append(
            rejected(validate(read_messages(spark, data_dir))).distinct()
        )
    reprocess_quarantined(stores)

    recovered = attach_ids(
        stores.master.read().select("msg_id", *CONTENT_COLUMNS),
        read_table(spark, data_dir, "identity_registry"),
    ).select(
        "msg_id",
        F.lit(True).alias("recovered"),
        *CONTENT_COLUMNS,
        F.col("uuid").alias("known_uuid")
    )
    still_rejected = stores.quarantine.read().select(
        "msg_id", F.lit(False).alias("recovered")
    )
    return recovered.unionByName(still_rejected, allowMissingColumns=True)
