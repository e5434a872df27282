"""End-to-end checks that run records through the real ingest job and verify results per person."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.times import instant, utc_clock
from cloakroom.loadtest.loads import generate_synthetic_records, preregister_half
from cloakroom.operators.records import STORE_RULES
from cloakroom.operators.skew import lookup_join
from cloakroom.runtime.workspace import create_temp_folder
from cloakroom.schemas import IDENTITY_COLUMNS
from cloakroom.sources.inputs import read_table
from cloakroom.sources.stores import Stores, open_working_stores
from cloakroom.sources.topics import FolderTopic, Topic, as_messages
from cloakroom.streaming.ingest.job import ingest_job
from cloakroom.targets import ACCEPTANCE_SECONDS


def verify_load(
    sent_df: DataFrame, preregistered_df: DataFrame, stores: Stores
) -> DataFrame:
    """Report whether each person with a valid record is registered once, kept their ID and is public."""
    valid_df = sent_df.where(STORE_RULES.record_fits())
    people = valid_df.groupBy(*IDENTITY_COLUMNS).agg(F.count("*").alias("n_sent"))
    registry_entries = (
        stores.registry.entries_for(valid_df)
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.count("*").alias("n_entries"), F.min("uuid").alias("uuid"))
    )
    joined_df = people.join(registry_entries, IDENTITY_COLUMNS, "left").join(
        preregistered_df.withColumnRenamed("uuid", "given_uuid"),
        IDENTITY_COLUMNS,
        "left",
    )
    public = stores.public.read().withColumn("is_public", F.lit(True))
    expected_uuid = F.col("given_uuid")
    return lookup_join(joined_df, public, ["uuid"], costly_rows=True).select(
        *IDENTITY_COLUMNS,
        "n_sent",
        expected_uuid.isNotNull().alias("preregistered"),
        F.col("n_entries").eqNullSafe(1).alias("registered"),
        (expected_uuid.isNull() | expected_uuid.eqNullSafe(F.col("uuid"))).alias(
            "id_kept"
        ),
        F.col("is_public").isNotNull().alias("in_public"),
        "favorite_color",
    )


def load_test_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preregister half, publish and ingest all sent records, and verify each person's outcome."""
    sent_df = read_table(spark, data_dir, "sent_records")
    stores = open_working_stores(spark, data_dir)
    preregistered_df = preregister_half(sent_df, stores)
    topic = FolderTopic(spark, create_temp_folder(spark, "topic"))
    topic.publish(as_messages(sent_df, F.col("sent_id"), F.col("sent_ts")))
    ingest_job(topic.stream(), stores).catch_up()
    return verify_load(sent_df, preregistered_df, stores)


def smoke_test_ingest(
    topic: Topic,
    stores: Stores,
    n_records: int = 10,
    wait_seconds: float = ACCEPTANCE_SECONDS,
) -> DataFrame:
    """Send synthetic records to a separately running ingest job, wait, and return the failures.

    The records are not removed from the stores, so this is intended for test deployments.
    """
    # Use the current time so that each invocation gets distinct people and message IDs.
    start_ns = time.time_ns()
    sent_df = generate_synthetic_records(topic.spark, n_records, seed=start_ns)
    preregistered_df = preregister_half(sent_df, stores)
    topic.publish(
        as_messages(sent_df, F.col("sent_id") + start_ns, instant(utc_clock()))
    )
    time.sleep(wait_seconds)
    is_ingested = F.col("registered") & F.col("id_kept") & F.col("in_public")
    return verify_load(sent_df, preregistered_df, stores).where(~is_ingested)
