"""Expiry of old audit records, preserving every snapshot at or after the retention cutoff."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.times import instant
from cloakroom.operators.latest import latest_per_key
from cloakroom.plans.history.snapshots import DEFAULT_SNAPSHOT_TS
from cloakroom.runtime.workspace import create_temp_folder
from cloakroom.schemas import MASTER_SCHEMA
from cloakroom.sources.inputs import read_table
from cloakroom.sources.tables import Table


def retained_records(master: DataFrame, cutoff: datetime) -> DataFrame:
    """Return all records after the cutoff, plus each patient's latest record at or before it."""
    is_old = F.col("ingest_ts") <= instant(cutoff)
    return master.where(~is_old).unionByName(
        latest_per_key(master.where(is_old), ["uuid"])
    )


def expire_audit_records(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = DEFAULT_SNAPSHOT_TS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the audit store without the records already superseded as of the cutoff.

    Returns the number of distinct records retained and expired per day.
    """
    master = read_table(spark, data_dir, "master_records")
    target = Table(
        spark, output_dir or create_temp_folder(spark, "retained"), MASTER_SCHEMA
    )
    retained = target.replace(retained_records(master, cutoff))

    def count_per_day(records: DataFrame, count_col: str) -> DataFrame:
        ingest_date = F.col("ingest_ts").cast("date").alias("ingest_date")
        return records.groupBy(ingest_date).agg(
            F.count_distinct("msg_id").alias(count_col)
        )

    return (
        count_per_day(master, "n_before")
        .join(count_per_day(retained, "n_kept"), "ingest_date", "left")
        .fillna(0)
        .select(
            "ingest_date",
            "n_kept",
            (F.col("n_before") - F.col("n_kept")).alias("n_expired"),
        )
    )
