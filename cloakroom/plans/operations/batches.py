"""Micro-batch metrics and stage durations from the batch log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.times import micros_between, seconds_between
from cloakroom.operators.latest import earliest_per_key
from cloakroom.operators.running import (
    RunningAggregate,
    rows_before,
    with_running_aggregates,
)
from cloakroom.runtime.workspace import create_temp_folder
from cloakroom.schemas import BATCH_STAGES
from cloakroom.sources.inputs import read_table
from cloakroom.sources.tables import write_table


def last_attempts(batch_log: DataFrame) -> DataFrame:
    """Return each batch's `n_attempts` and its last attempt's `start_ts` and `seconds`.

    `seconds` is null if that attempt did not finish.
    """
    seconds = seconds_between(F.col("start_ts"), F.col("finish_ts"))
    return (
        batch_log.select("batch_id", "start_ts", "finish_ts")
        .distinct()
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("n_attempts"),
            F.max("start_ts").alias("start_ts"),
            F.max_by(seconds, "start_ts").alias("seconds"),
        )
    )


def batch_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return each micro-batch's duration and attempt, record, patient and new ID counts.

    The duration is that of the last attempt. An ID is new in the batch that stored its first
    record.
    """
    master = read_table(spark, data_dir, "master_records")
    batch_sizes = (
        master.select("batch_id", "uuid", "msg_id")
        .distinct()
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("uuid").alias("n_patients"),
        )
    )
    order_columns = ["stored_ts", "msg_id"]
    new_ids = (
        earliest_per_key(
            master.select("uuid", *order_columns, "batch_id"), ["uuid"], order_columns
        )
        .groupBy("batch_id")
        .agg(F.count("*").alias("n_new_ids"))
    )
    metrics = (
        last_attempts(read_table(spark, data_dir, "batch_log"))
        .drop("start_ts")
        .join(batch_sizes.join(new_ids, "batch_id", "left"), "batch_id", "full")
        .fillna(0, subset=["n_attempts", "n_records", "n_patients", "n_new_ids"])
    )
    return write_table(metrics, output_dir or create_temp_folder(spark, "metrics"))


def batch_stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, exact median, exact p95 and maximum duration of each stage, per day.

    Interrupted attempts contribute only the stages they completed.
    """
    timestamps = [F.col(f"{stage}_ts") for stage in ["start", *BATCH_STAGES]]
    stages = [
        F.struct(
            F.lit(stage).alias("stage"), micros_between(start, end).alias("micros")
        )
        for stage, start, end in zip(BATCH_STAGES, timestamps, timestamps[1:])
    ]
    durations = (
        read_table(spark, data_dir, "batch_log")
        .select("batch_id", "start_ts", F.inline(F.array(*stages)))
        .where(F.col("micros").isNotNull())
        .withColumn("start_date", F.col("start_ts").cast("date"))
    )
    group_keys = ["start_date", "stage"]
    ranks = {
        "n_shorter": rows_before(),
        "n_longer": RunningAggregate("sum", F.lit(1), "after"),
    }
    ranked = with_running_aggregates(
        durations, group_keys, ["micros", "batch_id", "start_ts"], ranks
    )

    def percentile(percent: int) -> Column:
        rank = F.col("n_shorter") + 1
        reaches_percentile = rank * 100 >= (rank + F.col("n_longer")) * percent
        return F.min(F.when(reaches_percentile, F.col("micros")))

    return ranked.groupBy(*group_keys).agg(
        F.count("*").alias("n_attempts"),
        F.sum("micros").alias("total_us"),
        percentile(50).alias("p50_us"),
        percentile(95).alias("p95_us"),
        F.max("micros").alias("max_us"),
    )
