"""Incremental sessionization that supports out-of-order records.

A session is a sequence of one key's records with no inactivity longer than the session gap. It
stores its first and last record and its record count, and is identified by `first_msg_id`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.functions.times import period_start, timestamp_to_seconds, seconds
from cloakroom.operators.ranges import Ranges, overlaps_ranges

SESSION_SCHEMA = (
    "first_ts timestamp_ntz, first_msg_id bigint, last_ts timestamp_ntz, last_msg_id bigint, "
    "first_second bigint, last_second bigint, n_records bigint"
)
SESSION_EXISTS = "n_records > 0"


def within_session_gap(time_ranges: Ranges, gap_seconds: int) -> Column:
    """Return a predicate for sessions within `gap_seconds` of any time range, given in seconds."""
    return overlaps_ranges(time_ranges, "first_second", "last_second", gap_seconds)


def compute_session_upserts(
    records: DataFrame,
    sessions: DataFrame,
    key: str,
    gap_seconds: int,
    value_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the upserts that merge new, deduplicated records into the existing sessions.

    `sessions` only needs the sessions for the records' keys that satisfy `within_session_gap`.
    Each session takes `value_columns` from its last record. A session merged into an earlier one
    is returned with `n_records` set to 0, which marks it for deletion.
    """
    gap = seconds(gap_seconds)
    partial_sessions = _build_partial_sessions(records, key, gap_seconds, value_columns)
    combined = partial_sessions.withColumn("is_new", F.lit(True)).unionByName(
        sessions.select(*partial_sessions.columns, F.lit(False).alias("is_new"))
    )

    key_window = Window.partitionBy(key).orderBy("first_ts", "first_msg_id")
    previous_end = F.max("last_ts").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = combined.withColumn(
        "leads", previous_end.isNull() | (F.col("first_ts") > previous_end + gap)
    ).withColumn("session_no", F.count_if("leads").over(key_window))

    session_window = Window.partitionBy(key, "session_no")
    merged = sessionized.withColumns(
        {
            "last": F.max(F.struct("last_ts", "last_msg_id", *value_columns)).over(
                session_window
            ),
            "n_records": F.when(
                F.col("leads"), F.sum("n_records").over(session_window)
            ).otherwise(0),
            "has_grown": F.max("is_new").over(session_window),
        }
    )
    return (
        merged.where(F.col("has_grown") & (F.col("leads") | ~F.col("is_new")))
        .select(key, "first_ts", "first_msg_id", "last.*", "n_records")
        .withColumn("first_second", timestamp_to_seconds(F.col("first_ts")))
        .withColumn("last_second", timestamp_to_seconds(F.col("last_ts")))
        .sortWithinPartitions("last_second")
    )


def _build_partial_sessions(
    records: DataFrame, key: str, gap_seconds: int, value_columns: Sequence[str]
) -> DataFrame:
    """Pre-aggregate records into gap-length time buckets, each of which falls in one session.

    After this step, a hot key's row count is bounded by its time span, not its record volume.
    """

    def order_columns(prefix: str) -> list:
        return [
            F.col("ingest_ts").alias(f"{prefix}_ts"),
            F.col("msg_id").alias(f"{prefix}_msg_id"),
        ]

    return (
        records.groupBy(key, period_start(F.col("ingest_ts"), gap_seconds))
        .agg(
            F.min(F.struct(*order_columns("first"))).alias("first"),
            F.max(F.struct(*order_columns("last"), *value_columns)).alias("last"),
            F.count("*").alias("n_records"),
        )
        .select(key, "first.*", "last.*", "n_records")
    )
