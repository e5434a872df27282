"""Point-in-time snapshots. A record is effective from its `ingest_ts`."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.times import instant
from cloakroom.operators.asof import as_of_join
from cloakroom.operators.identity import attach_ids, filter_requests_by_kind
from cloakroom.operators.latest import latest_per_key
from cloakroom.runtime.workspace import materialize
from cloakroom.schemas import CONTENT_COLUMNS, IDENTITY_COLUMNS, RECORD_ORDER
from cloakroom.sources.inputs import read_records_until, read_table

DEFAULT_SNAPSHOT_TS = datetime(2024, 1, 15)
DEFAULT_COMPARISON_TS = datetime(2024, 1, 22)


def snapshot(master: DataFrame, at: datetime) -> DataFrame:
    """Return each patient's latest record at or before the given timestamp."""
    records = master.select("uuid", "msg_id", *CONTENT_COLUMNS, "ingest_ts")
    records_as_of = records.where(F.col("ingest_ts") <= instant(at))
    return latest_per_key(records_as_of, ["uuid"]).withColumnRenamed(
        "ingest_ts", "valid_from"
    )


def snapshot_as_of(
    spark: SparkSession, data_dir: str, at: datetime = DEFAULT_SNAPSHOT_TS
) -> DataFrame:
    """Reconstruct every patient's data as of the given timestamp.

    Includes records that were stored later, provided they were ingested by that timestamp.
    """
    return snapshot(read_records_until(spark, data_dir, at), at)


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    since: datetime = DEFAULT_SNAPSHOT_TS,
    at: datetime = DEFAULT_COMPARISON_TS,
) -> DataFrame:
    """Return the patients who were added or whose colour differs between two snapshots.

    A colour that changed and then reverted between the snapshots is not reported.
    """
    snapshots = _build_final_and_earlier_snapshots(
        read_records_until(spark, data_dir, at), F.col("ingest_ts") <= instant(since)
    )
    old_color = F.col("earlier.favorite_color")
    new_color = F.col("final.favorite_color")
    is_added = F.col("earlier").isNull()
    return snapshots.where(is_added | ~old_color.eqNullSafe(new_color)).select(
        "uuid",
        F.when(is_added, "added").otherwise("changed").alias("change_type"),
        old_color.alias("old_color"),
        new_color.alias("new_color"),
    )


def snapshot_late_revisions(
    spark: SparkSession, data_dir: str, at: datetime = DEFAULT_SNAPSHOT_TS
) -> DataFrame:
    """Return the patients whose snapshot was revised by late-arriving records stored after `at`.

    These revisions explain why a report generated at the time differs from one generated now.
    """
    snapshots = _build_final_and_earlier_snapshots(
        read_records_until(spark, data_dir, at), F.col("stored_ts") <= instant(at)
    )
    return snapshots.where(
        ~F.col("earlier.msg_id").eqNullSafe(F.col("final.msg_id"))
    ).select(
        "uuid",
        F.col("earlier.msg_id").alias("seen_msg_id"),
        F.col("earlier.favorite_color").alias("seen_color"),
        F.col("final.msg_id").alias("final_msg_id"),
        F.col("final.favorite_color").alias("final_color"),
        F.col("final.stored_ts").alias("revised_ts"),
    )


def answer_as_of_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all point-in-time requests with a single as-of join on patient and timestamp.

    A null `as_of_ts` defaults to `requested_ts`. Requests for unknown people, or for patients with
    no record by that time, return nulls.
    """
    requests = filter_requests_by_kind(
        read_table(spark, data_dir, "access_requests"), "as_of"
    ).select(
        "request_id",
        *IDENTITY_COLUMNS,
        F.coalesce("as_of_ts", "requested_ts").alias("at")
    )
    registry = read_table(spark, data_dir, "identity_registry")
    requests_with_ids = materialize(
        attach_ids(requests, registry).drop(*IDENTITY_COLUMNS)
    )
    records = read_table(spark, data_dir, "master_records").select(
        "uuid", *RECORD_ORDER, "favorite_color"
    )
    return as_of_join(
        requests_with_ids, records, ["uuid"], ["at", "request_id"], RECORD_ORDER
    ).select(
        "request_id",
        "uuid",
        "event.msg_id",
        F.col("event.ingest_ts").alias("valid_from"),
        "event.favorite_color",
    )


def _build_final_and_earlier_snapshots(
    records: DataFrame, is_earlier: Column
) -> DataFrame:
    """Build two snapshots in one pass: from all records, and from those matching `is_earlier`."""
    record = F.struct(*RECORD_ORDER, "favorite_color", "stored_ts")
    return records.groupBy("uuid").agg(
        F.max(record).alias("final"), F.max(F.when(is_earlier, record)).alias("earlier")
    )
