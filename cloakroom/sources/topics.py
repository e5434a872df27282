"""Message topics backed by Kafka or by a directory of Parquet files."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.draws import hash_randint
from cloakroom.functions.payloads import encode_payload
from cloakroom.functions.times import instant
from cloakroom.runtime.sizes import core_count
from cloakroom.runtime.workspace import side_by_side
from cloakroom.schemas import MESSAGES_SCHEMA
from cloakroom.sources.inputs import stream_files
from cloakroom.sources.tables import PendingWrite, Table

TOPIC_PARTITIONS = 12

# Number of low bits in a Kafka message's `msg_id` that hold the partition. The rest hold the offset.
_PARTITION_BITS = 16

# Skip dictionary encoding and statistics: payloads are large, mostly unique and never filtered on.
_PAYLOAD_WRITE_OPTIONS = {
    "parquet.enable.dictionary#payload": "false",
    "parquet.column.statistics.enabled#payload": "false",
}

# Each row group is decoded by a single task, and a default-sized one holds millions of short messages.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(2**20)}


def as_messages(records_df: DataFrame, msg_id: Column, ingest_ts: Column) -> DataFrame:
    """Encode typed records as messages without validation, assigning partitions by `msg_id`."""
    payload = encode_payload(F.col("name"), F.col("dob"), F.col("favorite_color"))
    partition = F.pmod(msg_id, F.lit(TOPIC_PARTITIONS))
    return records_df.select(
        msg_id.alias("msg_id"),
        partition.cast("int").alias("topic_partition"),
        F.call_function("div", msg_id - partition, F.lit(TOPIC_PARTITIONS)).alias(
            "topic_offset"
        ),
        ingest_ts.alias("ingest_ts"),
        payload.alias("payload"),
    )


def split_into_deliveries(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split rows into batches by `msg_id` hash, ignoring timestamps so that many arrive late."""
    batch_index = hash_randint(num_batches, F.col("msg_id"), seed=0, purpose="delivery")
    return [df.where(batch_index == i) for i in range(num_batches)]


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to the message schema. `msg_id` is stable across redeliveries."""
    epoch = instant(datetime(1970, 1, 1))
    return kafka_df.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias("msg_id"),
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        (epoch + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros("timestamp")).alias(
            "ingest_ts"
        ),
        F.col("value").alias("payload"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for archives and deployments without a broker."""

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def publish(self, messages_df: DataFrame) -> None:
        messages_df.write.options(**_PAYLOAD_WRITE_OPTIONS).mode("append").parquet(
            self.path
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGES_SCHEMA).parquet(self.path)

    def stream(self) -> DataFrame:
        return stream_files(
            self.spark, self.path, MESSAGES_SCHEMA, self.files_per_batch
        )


class TableTopic(Table):
    """A topic backed by a `Table`, with atomic publishes and small row groups for parallel decoding."""

    write_options = (
        Table.write_options | _PAYLOAD_WRITE_OPTIONS | _SMALL_ROW_GROUP_OPTIONS
    )

    def __init__(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ):
        super().__init__(spark, path, MESSAGES_SCHEMA)
        self.files_per_batch = files_per_batch

    def publish(self, messages_df: DataFrame) -> None:
        self.append(messages_df)

    def prepare_deliveries(self, batches: Sequence[DataFrame]) -> list[PendingWrite]:
        """Stage several batches concurrently. Commit the returned writes in order to publish them."""
        versioned_batches = enumerate(batches, start=self.next_number())
        return side_by_side(
            self.spark, *[partial(self.prepare, df, v) for v, df in versioned_batches]
        )

    def stream(self) -> DataFrame:
        return stream_files(
            self.spark,
            self.path,
            MESSAGES_SCHEMA,
            self.files_per_batch,
            recursiveFileLookup="true",
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package in the Spark session.

    `options` are passed through to the connector, for example `kafka.security.protocol`.
    """

    spark: SparkSession
    servers: str
    name: str
    messages_per_batch: int = 1_000_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def publish(self, messages_df: DataFrame) -> None:
        """Publish the payloads without keys. Kafka assigns the offsets and timestamps."""
        writer = messages_df.select(F.col("payload").alias("value")).write.format(
            "kafka"
        )
        writer.options(topic=self.name, **self._connection()).save()

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self.read_options()).load()
        )

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(**self.read_options())
        return from_kafka(
            reader.option("maxOffsetsPerTrigger", self.messages_per_batch).load()
        )

    def read_options(self) -> dict[str, str]:
        """Return options to read from the earliest offset on all cores, even with few partitions."""
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(core_count(self.spark)),
            **self._connection(),
        }

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


Topic = FolderTopic | TableTopic | KafkaTopic
