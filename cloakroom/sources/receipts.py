"""Detect already processed messages, usually without scanning the stores.

A message counts as processed if its ID is in the master store, the quarantine or the erased
messages table. Each write to the first two records a high-water mark (the maximum message ID so
far) per topic partition. Partitions are delivered in order, so unless messages are redelivered,
every ID in a batch is above these marks, regardless of how old its timestamps are.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.runtime.sizes import materialize_for_size_estimate
from cloakroom.sources.stores import Stores
from cloakroom.sources.tables import Table

# A batch's (min, max) message ID for each topic partition.
PartitionRanges = Mapping[int, tuple[int, int]]

# High-water mark key for rows whose partition is unknown.
_ANY_PARTITION = "any"


@dataclass(frozen=True)
class Marks:
    """High-water marks for a store's message IDs, keyed by topic partition."""

    highest: Mapping[str, int]

    @classmethod
    def of(cls, store: Table, erased_messages: Table) -> "Marks":
        """Load the marks from the last commit note, or scan for a global maximum if it is missing."""
        if note := store.last_note():
            return cls(json.loads(note))
        if not store.is_written():
            return cls({})
        msg_ids_df = store.read().select("msg_id").union(erased_messages.read())
        [(max_id,)] = msg_ids_df.agg(F.max("msg_id")).collect()
        return cls({} if max_id is None else {_ANY_PARTITION: max_id})

    def overlaps(self, partition_ranges: PartitionRanges) -> list[tuple[int, int]]:
        """Return the message ID subranges that may already be in the store."""
        return [
            (min_id, min(max_id, self.highest[key]))
            for partition, (min_id, max_id) in partition_ranges.items()
            for key in (str(partition), _ANY_PARTITION)
            if key in self.highest and min_id <= self.highest[key]
        ]

    def note_after(self, partition_ranges: PartitionRanges) -> str:
        """Return a JSON commit note with the marks advanced to cover `partition_ranges`."""
        updated_marks = dict(self.highest)
        for partition, (_, max_id) in partition_ranges.items():
            updated_marks[str(partition)] = max(
                max_id, updated_marks.get(str(partition), max_id)
            )
        return json.dumps(updated_marks)


def find_processed_messages(
    batch_df: DataFrame, stores: Stores, overlaps: list[tuple[int, int]], is_small: bool
) -> DataFrame:
    """Return the batch's already processed message IDs within the bounds of `overlaps`.

    A small batch is broadcast to avoid shuffling the stores. A large batch is joined using only its
    message IDs, so its full rows are shuffled later only if the result is too large to broadcast.
    """
    min_ids, max_ids = zip(*overlaps)
    processed_df = (
        stores.quarantine.read()
        .select("msg_id", F.lit(False).alias("is_final"))
        .union(stores.master.read().select("msg_id", F.lit(True)))
        .union(stores.erased_messages.read().select("msg_id", F.lit(True)))
        .where(F.col("msg_id").between(min(min_ids), max(max_ids)))
    )
    if is_small:
        matched_df = processed_df.join(F.broadcast(batch_df.select("msg_id")), "msg_id")
        return F.broadcast(matched_df.distinct())
    return materialize_for_size_estimate(
        processed_df.join(batch_df.select("msg_id"), "msg_id").distinct()
    )


def exclude_processed_messages(
    batch_df: DataFrame, processed_df: DataFrame
) -> DataFrame:
    """Drop already processed messages, except quarantined ones that now pass validation."""
    join_condition = (F.col("msg_id") == F.col("stored_id")) & (
        F.col("is_final") | F.col("reason").isNotNull()
    )
    return batch_df.join(
        processed_df.withColumnRenamed("msg_id", "stored_id"),
        join_condition,
        "left_anti",
    )
