"""Batch and streaming readers for input tables.

Each table is stored in a data directory as `<table>.parquet`, either a file or a directory. The
ingest's store directories are also valid data directories. `data_dir` may be a comma-separated list.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.times import instant, timestamp_to_seconds
from cloakroom.runtime.files import Folder
from cloakroom.runtime.sizes import (
    core_count,
    has_low_scan_parallelism,
    repartition_if_small,
)
from cloakroom.schemas import TABLE_SCHEMAS
from cloakroom.sources.tables import KeyedTable, Table

# Maximum input bytes per micro-batch for each core in the cluster.
_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    base_dir, name = _locate_table(spark, data_dir, f"{table}.parquet", table)
    path = f"{base_dir}/{name}"
    schema = TABLE_SCHEMAS[table]
    if name != table:
        return spark.read.schema(schema).parquet(path)
    if table == "public_records":
        return KeyedTable(spark, path, schema, key=["uuid"]).read()
    return Table(spark, path, schema).read()


def read_records_until(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    """Read audit records ingested at or before `as_of`, pruning a store's later partitions and files."""
    base_dir, name = _locate_table(
        spark, data_dir, "master_records.parquet", "master_records"
    )
    schema = (
        f"{TABLE_SCHEMAS['master_records']}, ingest_second bigint, ingest_date date"
    )
    if name == "master_records":
        ingest_date = F.col("ingest_date")
        ingest_second = F.col("ingest_second")
        records_df = (
            Table(spark, f"{base_dir}/{name}", schema)
            .read()
            .where(ingest_date.isNull() | (ingest_date <= instant(as_of).cast("date")))
            .where(
                ingest_second.isNull()
                | (ingest_second <= timestamp_to_seconds(instant(as_of)))
            )
            .drop("ingest_date", "ingest_second")
        )
    else:
        records_df = read_table(spark, data_dir, "master_records")
    return records_df.where(F.col("ingest_ts") <= instant(as_of))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pending messages, repartitioning small inputs so that decoding uses all cores."""
    return repartition_if_small(read_table(spark, data_dir, "patient_messages"))


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Stream a table in place, starting from its first file.

    For a store, only committed rows are read, excluding any deleted before the stream started.
    Delivery is at-least-once, because compaction causes rows to be read again.
    """
    base_dir, name = _locate_table(spark, data_dir, f"{table}.parquet", table)
    if name == table:
        store = Table(spark, f"{base_dir}/{name}", TABLE_SCHEMAS[table])
        stream_df = stream_files(
            spark, store.path, TABLE_SCHEMAS[table], recursiveFileLookup="true"
        )
        return stream_df.where(store.is_current_file())
    # The file stream source rejects a path to a single file but accepts a glob that matches it.
    return stream_files(spark, f"{base_dir}/{{{name}}}", TABLE_SCHEMAS[table])


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming equivalent of `read_messages`."""
    messages_df = stream_table(spark, data_dir, "patient_messages")
    if has_low_scan_parallelism(read_table(spark, data_dir, "patient_messages")):
        return messages_df.repartition(core_count(spark))
    return messages_df


def stream_files(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream the Parquet files under `path` in micro-batches limited by file count or size."""
    reader = spark.readStream.schema(schema).options(**options)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    batch_bytes = _BATCH_BYTES_PER_CORE * core_count(spark)
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def _locate_table(spark: SparkSession, data_dir: str, *names: str) -> tuple[str, str]:
    for base_dir in data_dir.split(","):
        for name in names:
            if Folder(spark, base_dir).has(name):
                return base_dir, name
    raise FileNotFoundError(f"there is no {names[0]} in {data_dir}")
