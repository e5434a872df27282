"""Health checks for the ingest topic: offsets, backlog and heavy-hitter identities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.ids import decode_identity, encode_identity
from cloakroom.functions.times import seconds
from cloakroom.operators.records import extract_valid_records, validate
from cloakroom.operators.running import RunningAggregate, with_running_aggregates
from cloakroom.operators.skew import frequent_values
from cloakroom.sources.inputs import read_messages, read_table
from cloakroom.targets import LATENCY_SECONDS


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each partition for redelivered, missing and late messages without reading payloads.

    A message is late if it is more than two seconds older than one at a lower offset.
    """
    order_columns = ["topic_offset", "ingest_ts", "msg_id"]
    deliveries = read_table(spark, data_dir, "patient_messages").select(
        "topic_partition", *order_columns
    )
    # Messages at the same offset are sorted by time, so none is late relative to the others.
    running_aggregates = {
        "previous_offset": RunningAggregate("max", F.col("topic_offset"), "before"),
        "newest_ts": RunningAggregate("max", F.col("ingest_ts"), "before"),
    }
    offset_delta = F.coalesce(
        F.col("topic_offset") - F.col("previous_offset"), F.lit(1)
    )
    is_late = F.col("ingest_ts") < F.col("newest_ts") - seconds(LATENCY_SECONDS)
    offset_stats = (
        with_running_aggregates(
            deliveries, ["topic_partition"], order_columns, running_aggregates
        )
        .groupBy("topic_partition")
        .agg(
            F.count_if(offset_delta > 0).alias("n_offsets"),
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
            F.sum(F.greatest(offset_delta - 1, F.lit(0))).alias("n_missing"),
            F.count_if(offset_delta > 1).alias("n_gaps"),
            F.count_if(is_late).alias("n_late"),
        )
    )
    row_counts = deliveries.groupBy("topic_partition").agg(F.count("*").alias("n_rows"))
    # An inner join would push a filter into one branch of `deliveries`, causing a second shuffle.
    return row_counts.join(offset_stats, "topic_partition", "right")


def topic_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the audit store's lag and the offset to resume from for each partition.

    A message is pending if it is valid but has no audit record. Rejects are counted separately.
    """
    stored = read_table(spark, data_dir, "master_records").select("msg_id").distinct()
    is_stored = F.col("is_stored").isNotNull()
    is_pending = ~is_stored & F.col("reason").isNull()
    return (
        validate(read_messages(spark, data_dir))
        .select("msg_id", "topic_partition", "topic_offset", "ingest_ts", "reason")
        .distinct()
        .join(stored.withColumn("is_stored", F.lit(True)), "msg_id", "left")
        .groupBy("topic_partition")
        .agg(
            F.count_if(is_stored).alias("n_stored"),
            F.count_if(~is_stored & ~is_pending).alias("n_rejected"),
            F.count_if(is_pending).alias("n_waiting"),
            F.min(F.when(is_pending, F.col("topic_offset"))).alias("resume_offset"),
            F.min(F.when(is_pending, F.col("ingest_ts"))).alias("waiting_since"),
        )
    )


def approx_heavy_hitter_identities(
    spark: SparkSession, data_dir: str, min_share: float = 0.0045
) -> DataFrame:
    """Return the identities that account for roughly `min_share` or more of accepted deliveries.

    These are usually placeholder identities that conflate many real patients.
    """
    records = extract_valid_records(read_messages(spark, data_dir))
    heavy_hitters = frequent_values(
        records, encode_identity(F.col("name"), F.col("dob")), min_share
    )
    return heavy_hitters.select(*decode_identity(F.col("value")), "approx_rows")
