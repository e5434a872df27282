"""Throughput and latency of stored records, measured against the service-level targets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.times import MICROS_PER_SECOND, micros_between, period_start
from cloakroom.sources.inputs import read_table
from cloakroom.targets import ACCEPTANCE_SECONDS, LATENCY_SECONDS, RECORDS_PER_MINUTE


def record_delays(master: DataFrame) -> DataFrame:
    """Return each distinct record's timestamps and ingest-to-visibility latency, `delay_us`."""
    return (
        master.select("msg_id", "ingest_ts", "stored_ts")
        .distinct()
        .withColumn("delay_us", micros_between(F.col("ingest_ts"), F.col("stored_ts")))
    )


def audit_throughput_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each minute's throughput as a share of the target, and its latency compliance.

    A minute meets the latency target if none of its records took more than two seconds to become
    visible.
    """
    n_late = F.count_if(F.col("delay_us") > LATENCY_SECONDS * MICROS_PER_SECOND)
    n_very_late = F.count_if(F.col("delay_us") > ACCEPTANCE_SECONDS * MICROS_PER_SECOND)
    return (
        record_delays(read_table(spark, data_dir, "master_records"))
        .groupBy(period_start(F.col("ingest_ts"), 60).alias("minute_start"))
        .agg(
            F.count("*").alias("n_records"),
            (F.count("*") / RECORDS_PER_MINUTE).alias("target_share"),
            F.max("delay_us").alias("max_delay_us"),
            n_late.alias("n_over_2s"),
            n_very_late.alias("n_over_5s"),
            (n_late == 0).alias("latency_met"),
        )
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily p50, p95 and p99 latency, with a rank error of at most 0.05%."""
    percents = [50, 95, 99]
    estimates = F.percentile_approx(
        "delay_us", [percent / 100 for percent in percents], 2_000
    )
    return (
        record_delays(read_table(spark, data_dir, "master_records"))
        .groupBy(F.col("stored_ts").cast("date").alias("stored_date"))
        .agg(
            F.count("*").alias("n_records"),
            *[
                estimates[i].alias(f"p{percent}_us")
                for i, percent in enumerate(percents)
            ],
        )
    )
