"""As-of joins that match each row to the nearest event in time with the same key."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.operators.running import (
    MIN_SLICE_ROWS,
    RunningAggregate,
    with_running_aggregates,
)
from cloakroom.schemas import CONTENT_COLUMNS


def as_of_join(
    left: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    left_order: Sequence[str],
    event_order: Sequence[str],
    direction: Literal["backward", "forward"] = "backward",
    min_slice_rows: int = MIN_SLICE_ROWS,
) -> DataFrame:
    """Add `event` to each left row: the last event at or before it, or the first at or after it.

    Each ordering is a time column followed by a bigint ID as a tiebreaker. `event` is a struct of
    the event's non-key columns, or null if there is no match. Key comparison is null-safe.

    The inputs are unioned into one timeline rather than joined, so the cost of a hot key is the
    sum of its row counts, not their product. Both inputs are scanned several times.
    """
    is_backward = direction == "backward"
    value_columns = [
        column for column in events.columns if column not in (*keys, *event_order)
    ]

    def to_timeline(
        df: DataFrame, order: Sequence[str], priority: int, *columns
    ) -> DataFrame:
        time, row_id = map(F.col, order)
        sort_columns = [
            time.alias("_time"),
            F.lit(priority).alias("_turn"),
            row_id.alias("_id"),
        ]
        return df.select(*sort_columns, *columns)

    # On equal timestamps, events sort on the side being searched, so the match is inclusive.
    event = F.struct(*event_order, *value_columns).alias("_event")
    timeline = to_timeline(left, left_order, 0, *left.columns).unionByName(
        to_timeline(events, event_order, -1 if is_backward else 1, *keys, event),
        allowMissingColumns=True,
    )
    nearest_event = (
        RunningAggregate("max", F.col("_event"), "before")
        if is_backward
        else RunningAggregate("min", F.col("_event"), "after")
    )
    matched = with_running_aggregates(
        timeline,
        keys,
        ["_time", "_turn", "_id"],
        {"event": nearest_event},
        min_slice_rows,
    )
    return matched.where(F.col("_turn") == 0).select(*left.columns, "event")


def with_next_stored_ts(sent: DataFrame, master: DataFrame) -> DataFrame:
    """Add `stored_ts`, the first time the same content was stored at or after `sent_ts`."""
    stored = master.select(*CONTENT_COLUMNS, "stored_ts", "msg_id")
    matched = as_of_join(
        sent,
        stored,
        CONTENT_COLUMNS,
        ["sent_ts", "sent_id"],
        ["stored_ts", "msg_id"],
        "forward",
    )
    return matched.select(*sent.columns, "event.stored_ts")
