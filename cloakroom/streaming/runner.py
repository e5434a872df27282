"""Run streaming jobs on an interval or until all available data is processed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cloakroom.runtime.session import set_defaults
from cloakroom.runtime.workspace import short_lived_folders
from cloakroom.sources.tables import KeyedTable, Table

DEFAULT_INTERVAL = "2 seconds"

BatchHandler = Callable[[DataFrame, int], object]

# Explicit session settings take precedence.
_STREAM_DEFAULTS = {
    # A small cached batch should run as a task per few thousand rows, not per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A batch is cached only while it is processed, too briefly for compression to pay off.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # The plan description is regenerated after each stage and includes every upstream cached plan.
    "spark.sql.ui.explainMode": "simple",
    # Keep state on disk with RocksDB, since it may never expire.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A stream with its micro-batch handler and checkpoint directory.

    Every start resumes from the checkpoint and replays any unfinished batch.
    """

    stream: DataFrame
    handler: BatchHandler
    checkpoint_dir: str
    output_mode: str = "append"

    def start(self, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
        """Run a micro-batch at every interval until the returned query is stopped."""
        return self._start(processingTime=interval)

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self._start(availableNow=True).awaitTermination()

    def _start(self, **trigger) -> StreamingQuery:
        writer = (
            self.stream.writeStream.foreachBatch(self._handle)
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint_dir)
            .trigger(**trigger)
        )
        # A query copies the session config when it starts, so the defaults can be unset afterwards.
        spark = self.stream.sparkSession
        applied_keys = set_defaults(spark, _STREAM_DEFAULTS)
        try:
            return writer.start()
        finally:
            for key in applied_keys:
                spark.conf.unset(key)

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_folders():
            self.handler(batch_df, batch_id)


@dataclass(frozen=True)
class LiveTable:
    """A materialized table and the streaming job that maintains it.

    Rows failing the SQL condition `exists_if` are tombstones. `helpers` are the job's state tables.
    """

    table: KeyedTable
    job: StreamJob
    exists_if: str = "true"
    helpers: Sequence[Table] = ()

    def read(self) -> DataFrame:
        return self.table.read().where(self.exists_if)

    def refresh(self) -> DataFrame:
        """Process all new data since the last checkpoint and return the table."""
        self.job.catch_up()
        return self.read()

    def compact(self) -> None:
        """Compact small writes in the output and state tables. Safe while the job is running."""
        for table in (self.table, *self.helpers):
            table.compact()


def batch_note(batch_id: int) -> str:
    """Return the commit note used to keep a write idempotent when its micro-batch is replayed."""
    return f"batch {batch_id}"
