"""Two ways to deduplicate redelivered messages. Neither drops late data."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.times import timestamp_to_seconds
from cloakroom.operators.ranges import Ranges, covering_ranges, overlaps_ranges
from cloakroom.runtime.workspace import cached
from cloakroom.sources.tables import Table


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str], remember_for: str | None = None
) -> DataFrame:
    """Deduplicate a stream by key before aggregation. Rows that share a key must be identical.

    Keys stay in Spark's state store indefinitely, or for `remember_for` (such as `7 days`) after
    arrival. This TTL bounds the state, and results stay exact if no redelivery comes after it.
    """

    # Streaming `dropDuplicates` shuffles every row, so a heavily duplicated key would cause skew.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            distinct = table.group_by(table.column_names, use_threads=False).aggregate(
                []
            )
            yield from distinct.to_batches()

    locally_deduplicated = stream.mapInArrow(deduplicate_batches, stream.schema)
    if remember_for is None:
        return locally_deduplicated.dropDuplicates(list(keys))
    return (
        locally_deduplicated.withColumn("_arrived", F.current_timestamp())
        .withWatermark("_arrived", remember_for)
        .dropDuplicatesWithinWatermark(list(keys))
        .drop("_arrived")
    )


class SeenMessages:
    """Table of processed message IDs, for deduplication inside a micro-batch handler.

    A redelivered message keeps its original timestamp, so a batch reads only its own time ranges.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, "msg_id bigint, ingest_second bigint")

    @contextmanager
    def new_in(self, batch_df: DataFrame) -> Iterator[tuple[DataFrame, Ranges]]:
        """The batch's distinct rows with a new `msg_id`, and the seconds that the batch touches.

        They count as seen once the block has succeeded, so a replay gets the same rows again.
        """
        ingest_second = timestamp_to_seconds(F.col("ingest_ts"))
        with cached(batch_df.distinct()) as distinct_df:
            time_ranges = covering_ranges(distinct_df, ingest_second, width=60)
            seen = self.table.read().where(
                overlaps_ranges(time_ranges, "ingest_second", "ingest_second")
            )
            with cached(distinct_df.join(seen, "msg_id", "left_anti")) as new_messages:
                yield new_messages, time_ranges
                new_entries = new_messages.withColumn("ingest_second", ingest_second)
                self.table.append(new_entries.sortWithinPartitions("ingest_second"))
