"""Streaming check that records reported by senders are stored within the latency targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    timestamp_to_seconds,
)
from cloakroom.operators.asof import with_next_stored_ts
from cloakroom.operators.ranges import covering_ranges, overlaps_ranges
from cloakroom.operators.skew import lookup_join
from cloakroom.runtime.sizes import materialize_for_size_estimate
from cloakroom.runtime.workspace import materialize, create_temp_folder
from cloakroom.schemas import CONTENT_COLUMNS
from cloakroom.sources.inputs import stream_table
from cloakroom.sources.tables import KeyedTable, Table
from cloakroom.streaming.runner import LiveTable, StreamJob
from cloakroom.targets import ACCEPTANCE_SECONDS, LATENCY_SECONDS


def track_delivery_status(
    sent: DataFrame, stored: DataFrame, output_dir: str
) -> LiveTable:
    """Maintain the delivery status of every sent record: `on_time`, `slow` or `missing`.

    A record starts as `missing` and is updated when its matching stored record arrives, however
    late. Both streams are logged, and each batch reclassifies only the sent records within seconds
    of its own rows. A stream-stream join would instead pair every sent event of a placeholder
    identity with all of its stored events, and delay the last results until the watermark advances.
    """
    spark = sent.sparkSession

    def to_events(df: DataFrame, id_col: str, ts_col: str, is_sent: bool) -> DataFrame:
        columns = {
            "event_id": F.col(id_col),
            "ts": F.col(ts_col),
            "slot": F.floor(timestamp_to_seconds(F.col(ts_col)) / ACCEPTANCE_SECONDS),
            "is_sent": F.lit(is_sent),
        }
        return df.withColumns(columns).select(*columns, *CONTENT_COLUMNS)

    events = to_events(sent, "sent_id", "sent_ts", True).union(
        to_events(stored, "msg_id", "stored_ts", False)
    )
    event_log = Table(spark, f"{output_dir}/events", events.schema.toDDL())
    status_table = KeyedTable(
        spark,
        f"{output_dir}/table",
        "sent_id bigint, delay_us bigint, status string",
        ["sent_id"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch logs duplicate events, which is as harmless as a redelivery.
        with event_log.prepare(batch_df.sortWithinPartitions("slot")) as log_write:
            log_write.commit()
        if not log_write.read().isEmpty():
            status_table.upsert(
                _classify_deliveries(
                    *_get_affected_events(log_write.read(), event_log.read())
                )
            )

    return LiveTable(
        status_table,
        StreamJob(events, process_batch, f"{output_dir}/progress"),
        helpers=[event_log],
    )


def _get_affected_events(
    batch_df: DataFrame, event_log: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the sent events whose status the batch can change, and their candidate stored events.

    Slots are `ACCEPTANCE_SECONDS` wide, so a sent event's match is in the same slot or the next.
    """
    slot = F.col("slot")
    slot_ranges = covering_ranges(batch_df, slot, width=60 // ACCEPTANCE_SECONDS)
    pruned_log = event_log.where(overlaps_ranges(slot_ranges, "slot", "slot", margin=1))
    slot_offsets = [(True, -1), (True, 0), (False, -1), (False, 0), (False, 1)]
    lookup_keys = [
        F.struct(F.lit(is_sent).alias("is_sent"), (slot + offset).alias("slot"))
        for is_sent, offset in slot_offsets
    ]
    slots = materialize_for_size_estimate(
        batch_df.select(slot)
        .distinct()
        .select(F.inline(F.array(*lookup_keys)))
        .distinct()
    )
    affected = materialize(
        lookup_join(pruned_log, slots, ["is_sent", "slot"], "left_semi").drop("slot")
    )
    return affected.where(F.col("is_sent")), affected.where(~F.col("is_sent"))


def _classify_deliveries(sent_events: DataFrame, stored_events: DataFrame) -> DataFrame:
    matched = with_next_stored_ts(
        sent_events.withColumnsRenamed({"event_id": "sent_id", "ts": "sent_ts"}),
        stored_events.withColumnsRenamed({"event_id": "msg_id", "ts": "stored_ts"}),
    )
    delay = micros_between(F.col("sent_ts"), F.col("stored_ts"))
    is_delivered = delay <= ACCEPTANCE_SECONDS * MICROS_PER_SECOND
    status = (
        F.when(delay <= LATENCY_SECONDS * MICROS_PER_SECOND, "on_time")
        .when(is_delivered, "slow")
        .otherwise("missing")
    )
    return matched.select(
        "sent_id", F.when(is_delivered, delay).alias("delay_us"), status.alias("status")
    )


def stream_delivery_check(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the senders' log and the audit store, and return each record's latency and status.

    A record is `on_time` if one with equal content was stored within two seconds of being sent,
    `slow` if within five, and otherwise `missing`.
    """
    sent = stream_table(spark, data_dir, "sent_records")
    stored = stream_table(spark, data_dir, "master_records")
    return track_delivery_status(
        sent, stored, output_dir or create_temp_folder(spark, "delivery")
    ).refresh()
