"""Streaming deduplication of retried messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.operators.sessions import (
    SESSION_SCHEMA,
    SESSION_EXISTS,
    compute_session_upserts,
    within_session_gap,
)
from cloakroom.runtime.workspace import create_temp_folder
from cloakroom.sources.inputs import stream_table
from cloakroom.sources.tables import KeyedTable
from cloakroom.streaming.repeats import SeenMessages
from cloakroom.streaming.runner import LiveTable, StreamJob, batch_note


def deduplicate_retries(
    messages: DataFrame, output_dir: str, retry_seconds: int = 5
) -> LiveTable:
    """Keep the first message, with its payload, from each burst of identical payloads.

    Messages are sessionized by the SHA-256 digest of their payload, with a gap of `retry_seconds`.
    Each distinct payload is shuffled only once, to join it back to the retained messages.
    """
    spark = messages.sparkSession
    schema = f"digest binary, {SESSION_SCHEMA}, payload binary"
    table = KeyedTable(spark, f"{output_dir}/table", schema, ["digest", "first_msg_id"])
    seen = SeenMessages(spark, f"{output_dir}/seen")

    # A message with a null payload is never a retry, so use its ID as the digest.
    msg_id_bytes = F.col("msg_id").cast("string").cast("binary")
    digest = F.coalesce(F.unhex(F.sha2("payload", 256)), msg_id_bytes).alias("digest")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with seen.new_in(batch_df.select("msg_id", "ingest_ts", digest)) as (
            new_messages,
            time_ranges,
        ):
            if table.last_note() != batch_note(batch_id):
                digests = new_messages.select("digest").distinct()
                sessions = table.rows_for(
                    digests, within_session_gap(time_ranges, retry_seconds)
                )
                upserts = compute_session_upserts(
                    new_messages, sessions, "digest", retry_seconds
                )
                payloads = batch_df.select(digest, "payload").dropDuplicates(["digest"])
                table.upsert(
                    upserts.join(payloads, "digest", "left"), batch_note(batch_id)
                )

    projected = messages.select("msg_id", "ingest_ts", "payload")
    job = StreamJob(projected, process_batch, f"{output_dir}/progress")
    return LiveTable(table, job, SESSION_EXISTS, [seen.table])


def stream_drop_retries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the pending messages and return those that are not retries.

    A retry has the same payload as a message at most five seconds before it, which may itself be a
    retry.
    """
    job_dir = output_dir or create_temp_folder(spark, "retries")
    deduplicated = deduplicate_retries(
        stream_table(spark, data_dir, "patient_messages"), job_dir
    ).refresh()
    return deduplicated.select(
        F.col("first_msg_id").alias("msg_id"),
        F.col("first_ts").alias("ingest_ts"),
        (F.col("n_records") - 1).alias("n_retries"),
    )
