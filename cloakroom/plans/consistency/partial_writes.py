"""Detection of partial writes that reached only some of the stores."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.operators.skew import lookup_join
from cloakroom.runtime.sizes import materialize_for_size_estimate
from cloakroom.runtime.workspace import materialize
from cloakroom.sources.inputs import read_table

WRITE_TARGETS = ["registry", "public_new", "public_known"]


def id_presence(**stores: DataFrame) -> DataFrame:
    """Return one row per `uuid`, with a presence flag per store named by its keyword argument."""
    tagged_ids = [
        df.select("uuid", F.lit(flag).alias("flag")) for flag, df in stores.items()
    ]
    flags = [F.bool_or(F.col("flag") == flag).alias(flag) for flag in stores]
    return reduce(DataFrame.union, tagged_ids).groupBy("uuid").agg(*flags)


def cross_store_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IDs that are missing from the registry, or have audit records but no public row.

    A registered patient with no records is valid and is not reported.
    """
    presence = id_presence(
        in_registry=read_table(spark, data_dir, "identity_registry"),
        in_master=read_table(spark, data_dir, "master_records"),
        in_public=read_table(spark, data_dir, "public_records"),
    )
    return presence.where(
        ~F.col("in_registry") | (F.col("in_master") & ~F.col("in_public"))
    )


def failed_write_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and patients affected by each write failure that was only logged.

    A later batch may have written the missing rows, so `n_still_missing` counts the patients that
    still need repair.
    """
    failures = materialize_for_size_estimate(
        read_table(spark, data_dir, "batch_log")
        .select("batch_id", F.explode("write_errors.target").alias("target"))
        .where(F.col("target").isin(WRITE_TARGETS))
        .distinct()
    )
    records = read_table(spark, data_dir, "master_records").select(
        "batch_id", "uuid", "msg_id"
    )
    affected_patients = materialize(
        lookup_join(records, failures, ["batch_id"], "left_semi")
        .groupBy("batch_id", "uuid")
        .agg(F.count_distinct("msg_id").alias("n_records"))
    )
    presence = id_presence(
        in_registry=read_table(spark, data_dir, "identity_registry"),
        in_public=read_table(spark, data_dir, "public_records"),
    )
    batch_counts = (
        lookup_join(affected_patients, presence, ["uuid"])
        .groupBy("batch_id")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.count("*").alias("n_patients"),
            F.count_if("in_registry").alias("n_registered"),
            F.count_if("in_public").alias("n_public"),
        )
    )
    is_registry = F.col("target") == "registry"
    n_present = F.when(is_registry, F.col("n_registered")).otherwise(F.col("n_public"))
    return (
        failures.join(batch_counts, "batch_id", "left")
        .withColumn("n_still_missing", F.col("n_patients") - n_present)
        .select("batch_id", "target", "n_records", "n_patients", "n_still_missing")
        .fillna(0)
    )
