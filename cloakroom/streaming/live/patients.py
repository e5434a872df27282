"""Incremental aggregates over the audit store: current colour counts and patient sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.operators.latest import latest_per_key
from cloakroom.operators.sessions import (
    SESSION_SCHEMA,
    SESSION_EXISTS,
    compute_session_upserts,
    within_session_gap,
)
from cloakroom.runtime.workspace import cached, materialize, create_temp_folder
from cloakroom.schemas import PUBLIC_SCHEMA, RECORD_ORDER
from cloakroom.sources.inputs import stream_table
from cloakroom.sources.tables import KeyedTable
from cloakroom.streaming.repeats import SeenMessages
from cloakroom.streaming.runner import LiveTable, StreamJob, batch_note


def live_color_counts(records: DataFrame, output_dir: str) -> LiveTable:
    """Maintain patient counts per current colour, applying deltas for each batch's patients only.

    Each patient's latest record is kept in a second table. It is written after the counts, so a
    batch replayed before the counts are committed computes the same deltas again.
    """
    spark = records.sparkSession
    projected = records.select("uuid", *RECORD_ORDER, "favorite_color")
    schema = "favorite_color string, n_patients bigint"
    counts = KeyedTable(spark, f"{output_dir}/table", schema, ["favorite_color"])
    record_schema = f"{PUBLIC_SCHEMA}, ingest_ts timestamp_ntz, msg_id bigint"
    latest_records = KeyedTable(spark, f"{output_dir}/latest", record_schema, ["uuid"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming = materialize(latest_per_key(batch_df, ["uuid"]))
        with cached(_newer_records(incoming, latest_records.versions())) as updates:
            if counts.last_note() != batch_note(batch_id):
                deltas = _color_deltas(updates)
                counts.upsert(
                    _apply_count_deltas(deltas, counts.read()), batch_note(batch_id)
                )
            latest_records.upsert(updates)

    job = StreamJob(projected, process_batch, f"{output_dir}/progress")
    return LiveTable(counts, job, "n_patients > 0", [latest_records])


def _newer_records(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming records newer than the patient's latest stored one (`earlier`), if any."""
    same_patient = F.col("uuid").eqNullSafe(F.col("holder"))
    matching = stored.withColumnRenamed("uuid", "holder").join(
        incoming, same_patient, "left_semi"
    )
    record = F.struct(*RECORD_ORDER, "favorite_color")
    latest_stored = latest_per_key(matching, ["holder"]).select(
        "holder", record.alias("earlier")
    )
    return (
        incoming.join(latest_stored, same_patient, "left")
        .where(F.col("earlier").isNull() | (record > F.col("earlier")))
        .drop("holder")
    )


def _color_deltas(updates: DataFrame) -> DataFrame:
    """Emit a `change` of +1 for each patient's new colour and -1 for the previous one, if any."""
    increment = F.struct("favorite_color", F.lit(1).alias("change"))
    decrement = F.struct("earlier.favorite_color", F.lit(-1).alias("change"))
    deltas = F.when(F.col("earlier").isNull(), F.array(increment)).otherwise(
        F.array(increment, decrement)
    )
    return updates.select(F.inline(deltas))


def _apply_count_deltas(deltas: DataFrame, counts: DataFrame) -> DataFrame:
    """Return updated patient counts for the colours with a non-zero net change."""
    return (
        deltas.unionByName(counts, allowMissingColumns=True)
        .groupBy("favorite_color")
        .agg(
            F.sum("change").alias("change"),
            F.zeroifnull(F.sum("n_patients")).alias("earlier"),
        )
        .where(F.col("change") != 0)
        .select(
            "favorite_color", (F.col("earlier") + F.col("change")).alias("n_patients")
        )
    )


def patient_sessions(
    records: DataFrame, output_dir: str, gap_minutes: int = 30
) -> LiveTable:
    """Maintain each patient's sessions, including open ones. Late records can merge sessions."""
    spark = records.sparkSession
    schema = f"uuid string, {SESSION_SCHEMA}, last_color string"
    table = KeyedTable(spark, f"{output_dir}/table", schema, ["uuid", "first_msg_id"])
    seen = SeenMessages(spark, f"{output_dir}/seen")
    gap_seconds = gap_minutes * 60

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with seen.new_in(batch_df) as (new_records, time_ranges):
            if table.last_note() != batch_note(batch_id):
                patient_ids = new_records.select("uuid").distinct()
                sessions = table.rows_for(
                    patient_ids, within_session_gap(time_ranges, gap_seconds)
                )
                upserts = compute_session_upserts(
                    new_records, sessions, "uuid", gap_seconds, ["last_color"]
                )
                table.upsert(upserts, batch_note(batch_id))

    projected = records.select(
        "uuid", *RECORD_ORDER, F.col("favorite_color").alias("last_color")
    )
    job = StreamJob(projected, process_batch, f"{output_dir}/progress")
    return LiveTable(table, job, SESSION_EXISTS, [seen.table])


def stream_live_color_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the audit store and return the patient count per current colour."""
    records = stream_table(spark, data_dir, "master_records")
    return live_color_counts(
        records, output_dir or create_temp_folder(spark, "colors")
    ).refresh()


def stream_patient_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the audit store and return each patient's sessions with the last colour of each.

    A session ends after more than 30 minutes of inactivity.
    """
    records = stream_table(spark, data_dir, "master_records")
    sessions = patient_sessions(
        records, output_dir or create_temp_folder(spark, "sessions")
    ).refresh()
    return sessions.select("uuid", "first_ts", "last_ts", "n_records", "last_color")
