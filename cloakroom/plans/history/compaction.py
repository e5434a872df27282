"""Compaction of the audit store's small appended files into daily partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.runtime.workspace import create_temp_folder
from cloakroom.schemas import MASTER_SCHEMA
from cloakroom.sources.inputs import read_table
from cloakroom.sources.tables import Table


class RecordLossError(RuntimeError):
    """Raised when a rewrite is missing records and was therefore not committed."""


def compact_by_day(target: Table, records: DataFrame | None = None) -> DataFrame:
    """Overwrite `target` with deduplicated `records`, which default to its current contents.

    Files are range-partitioned by date and message ID, so a high-volume day is spread over many
    tasks and readers can skip most files. Ingestion can continue to append concurrently.
    """
    commit_number = target.next_number()
    if records is None:
        records = target.read(before=commit_number)
    sorted_records = (
        records.distinct()
        .withColumn("ingest_date", F.col("ingest_ts").cast("date"))
        .repartitionByRange("ingest_date", "msg_id")
        .sortWithinPartitions("ingest_date", "msg_id")
    )
    with target.prepare_rewrite(
        sorted_records, commit_number, partition_by=["ingest_date"]
    ) as pending:
        msg_ids = records.select("msg_id").distinct()
        if n_missing := msg_ids.join(pending.read(), "msg_id", "left_anti").count():
            raise RecordLossError(
                f"{n_missing} records are missing from the rewritten store"
            )
        pending.commit()
    return pending.read()


def compact_master_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the audit store and report retained records and dropped duplicates per day.

    Duplicates come from replayed batches. Records with distinct message IDs are all retained.
    """
    master = read_table(spark, data_dir, "master_records")
    target = Table(
        spark, output_dir or create_temp_folder(spark, "master"), MASTER_SCHEMA
    )
    ingest_date = F.col("ingest_ts").cast("date").alias("ingest_date")
    compacted_stats = (
        compact_by_day(target, master)
        .groupBy(ingest_date)
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("uuid").alias("n_patients"),
            F.min("msg_id").alias("min_msg_id"),
            F.max("msg_id").alias("max_msg_id"),
        )
    )
    return (
        compacted_stats.join(master.groupBy(ingest_date).count(), "ingest_date")
        .withColumn("n_dropped", F.col("count") - F.col("n_records"))
        .drop("count")
    )
