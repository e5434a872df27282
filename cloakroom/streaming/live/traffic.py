"""Topic monitoring: per-minute throughput, reject rate alerts and first-seen identities.

These are streaming aggregates. Set `remember_for` to bound dedup state: see `deduplicate_stream`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.ids import encode_identity
from cloakroom.functions.payloads import payload_bytes
from cloakroom.functions.times import period_start
from cloakroom.operators.identity import find_registered
from cloakroom.operators.records import extract_valid_records, validate
from cloakroom.runtime.workspace import materialize, create_temp_folder
from cloakroom.schemas import IDENTITY_COLUMNS, RECORD_ORDER
from cloakroom.sources.inputs import read_table, stream_messages
from cloakroom.sources.tables import KeyedTable
from cloakroom.streaming.repeats import deduplicate_stream
from cloakroom.streaming.runner import LiveTable, StreamJob


def minute_throughput(
    messages: DataFrame, output_dir: str, remember_for: str | None = None
) -> LiveTable:
    """Count messages, bytes, accepted messages and distinct identities per minute."""
    is_accepted = F.col("reason").isNull()
    is_identity_row = F.col("as_person")
    # Streaming aggregates do not support distinct counts, so each accepted message emits an extra
    # row for its identity in that minute. A single deduplication handles both row types.
    identity_flags = F.when(is_accepted, F.lit([False, True])).otherwise(F.lit([False]))
    events = (
        validate(messages)
        .withColumn("as_person", F.explode(identity_flags))
        .select(
            period_start(F.col("ingest_ts"), 60).alias("minute_start"),
            F.when(~is_identity_row, F.col("msg_id")).alias("msg_id"),
            F.when(is_identity_row, encode_identity(F.col("name"), F.col("dob"))).alias(
                "person"
            ),
            F.when(~is_identity_row, payload_bytes(F.col("payload"))).alias("n_bytes"),
            (~is_identity_row & is_accepted).alias("accepted"),
        )
    )
    deduplicated = deduplicate_stream(
        events, ["minute_start", "msg_id", "person"], remember_for
    )
    throughput = deduplicated.groupBy("minute_start").agg(
        F.count("msg_id").alias("n_messages"),
        F.sum("n_bytes").alias("n_bytes"),
        F.count_if("accepted").alias("n_accepted"),
        F.count("person").alias("n_identities"),
    )
    return _live_aggregate(throughput, ["minute_start"], output_dir)


def reject_rate_alerts(
    messages: DataFrame,
    output_dir: str,
    remember_for: str | None = None,
    min_messages: int = 10,
    alert_percent: int = 20,
) -> LiveTable:
    """Count rejected messages in sliding ten-minute windows and flag high reject rates."""
    is_rejected = F.col("reason").isNotNull().alias("rejected")
    validated = validate(messages).select("msg_id", "ingest_ts", is_rejected)
    n_messages = F.col("n_messages")
    n_rejected = F.col("n_rejected")
    alert = (n_messages >= min_messages) & (
        n_rejected * 100 >= n_messages * alert_percent
    )
    windows = (
        deduplicate_stream(validated, ["msg_id"], remember_for)
        .groupBy(F.window("ingest_ts", "10 minutes", "5 minutes"))
        .agg(
            F.count("*").alias("n_messages"), F.count_if("rejected").alias("n_rejected")
        )
        .select(F.col("window.start").alias("window_start"), n_messages, n_rejected)
        .withColumn("alert", alert)
    )
    return _live_aggregate(windows, ["window_start"], output_dir)


def first_seen_identities(
    messages: DataFrame,
    output_dir: str,
    registry: DataFrame,
    remember_for: str | None = None,
) -> LiveTable:
    """Track identities missing from `registry`, with their first message and message count."""
    identities = (
        deduplicate_stream(
            extract_valid_records(messages).drop("favorite_color"),
            ["msg_id"],
            remember_for,
        )
        .groupBy(*IDENTITY_COLUMNS)
        .agg(
            F.min(F.struct(*RECORD_ORDER)).alias("first"),
            F.count("*").alias("n_messages"),
        )
        .select(
            *IDENTITY_COLUMNS,
            F.col("first.msg_id").alias("first_msg_id"),
            F.col("first.ingest_ts").alias("first_ts"),
            "n_messages",
        )
    )
    table = _table_for(identities, IDENTITY_COLUMNS, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Using the batch itself twice would run the stateful operators twice, even if it is cached.
        updates = materialize(batch_df)
        # Prefiltering the registry to the batch's identities avoids shuffling it for a small batch.
        table.upsert(
            updates.join(
                find_registered(updates, registry), IDENTITY_COLUMNS, "left_anti"
            )
        )

    return LiveTable(
        table, StreamJob(identities, process_batch, f"{output_dir}/progress", "update")
    )


def _live_aggregate(
    aggregate: DataFrame, key_columns: list[str], output_dir: str
) -> LiveTable:
    """Build a live table that upserts the changed rows of a streaming aggregate."""
    table = _table_for(aggregate, key_columns, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_df)

    return LiveTable(
        table, StreamJob(aggregate, process_batch, f"{output_dir}/progress", "update")
    )


def _table_for(df: DataFrame, key_columns: list[str], output_dir: str) -> KeyedTable:
    return KeyedTable(
        df.sparkSession, f"{output_dir}/table", df.schema.toDDL(), key_columns
    )


def stream_minute_throughput(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    remember_for: str | None = None,
) -> DataFrame:
    """Stream the pending messages and return the throughput per minute."""
    job_dir = output_dir or create_temp_folder(spark, "minutes")
    return minute_throughput(
        stream_messages(spark, data_dir), job_dir, remember_for
    ).refresh()


def stream_reject_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    remember_for: str | None = None,
) -> DataFrame:
    """Stream the pending messages and return rejects per window, alerting at a rate of 20% or more.

    Windows are ten minutes long and slide by five. Those with fewer than ten messages never alert.
    """
    job_dir = output_dir or create_temp_folder(spark, "alerts")
    return reject_rate_alerts(
        stream_messages(spark, data_dir), job_dir, remember_for
    ).refresh()


def stream_first_seen_identities(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    remember_for: str | None = None,
) -> DataFrame:
    """Stream the pending messages and return the identities that are not in the registry.

    Each row identifies the earliest message for its identity, even if that message arrived late.
    """
    job_dir = output_dir or create_temp_folder(spark, "newcomers")
    messages = stream_messages(spark, data_dir)
    registry = read_table(spark, data_dir, "identity_registry")
    return first_seen_identities(messages, job_dir, registry, remember_for).refresh()
