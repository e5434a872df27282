"""Evaluation of completed load tests against the acceptance criteria."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.times import seconds, seconds_between
from cloakroom.operators.asof import with_next_stored_ts
from cloakroom.operators.identity import attach_ids
from cloakroom.operators.records import STORE_RULES
from cloakroom.operators.skew import lookup_join
from cloakroom.runtime.sizes import materialize_for_size_estimate
from cloakroom.schemas import IDENTITY_COLUMNS, STORE_TABLES
from cloakroom.sources.inputs import read_table
from cloakroom.targets import ACCEPTANCE_SECONDS, LOAD_SECONDS, RECORDS_PER_MINUTE


def load_test_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each load meets the acceptance criteria.

    A load passes if it was sent within a minute, and all its valid records were stored within five
    seconds of the last send and appear in the public store. `full_volume` indicates whether the
    load also reached one million records.
    """
    registry, master, public = (
        read_table(spark, data_dir, table) for table in STORE_TABLES
    )
    sent_df = read_table(spark, data_dir, "sent_records")
    valid_df = sent_df.where(STORE_RULES.record_fits())
    loads = materialize_for_size_estimate(
        sent_df.groupBy("load_id").agg(
            F.count("*").alias("n_sent"),
            F.count_if(STORE_RULES.record_fits()).alias("n_valid"),
            seconds_between(F.min("sent_ts"), F.max("sent_ts")).alias("send_seconds"),
            (F.max("sent_ts") + seconds(ACCEPTANCE_SECONDS)).alias("deadline"),
        )
    )
    is_complete = (F.col("n_stored") == F.col("n_valid")) & (
        F.col("n_public") == F.col("n_valid")
    )
    return (
        loads.join(_count_stored_on_time(valid_df, loads, master), "load_id", "left")
        .join(_count_public_records(valid_df, registry, public), "load_id", "left")
        .fillna(0, subset=["n_stored", "n_public"])
        .select(
            "load_id",
            "n_sent",
            "n_valid",
            "n_stored",
            "n_public",
            "send_seconds",
            (F.col("n_sent") >= RECORDS_PER_MINUTE).alias("full_volume"),
            (is_complete & (F.col("send_seconds") <= LOAD_SECONDS)).alias("passed"),
        )
    )


def _count_stored_on_time(
    sent_df: DataFrame, loads: DataFrame, master: DataFrame
) -> DataFrame:
    """Count, per load, the records whose first match stored after sending met the deadline."""
    stored_df = with_next_stored_ts(sent_df, master).select(
        "sent_id", "load_id", "stored_ts"
    )
    return (
        lookup_join(
            stored_df,
            loads.select("load_id", "deadline"),
            ["load_id"],
            costly_rows=True,
        )
        .groupBy("load_id")
        .agg(F.count_if(F.col("stored_ts") <= F.col("deadline")).alias("n_stored"))
    )


def _count_public_records(
    sent_df: DataFrame, registry: DataFrame, public: DataFrame
) -> DataFrame:
    public_entries = lookup_join(registry, public.select("uuid"), ["uuid"], "left_semi")
    return (
        attach_ids(
            sent_df.select("sent_id", "load_id", *IDENTITY_COLUMNS),
            public_entries,
            "left_semi",
        )
        .groupBy("load_id")
        .agg(F.count("*").alias("n_public"))
    )
