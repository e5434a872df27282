"""Preparation and publishing of load test records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.draws import is_sampled
from cloakroom.functions.payloads import payload_text
from cloakroom.operators.identity import issue_ids
from cloakroom.operators.records import STORE_RULES, decode
from cloakroom.plans.registry.loading import insert_if_absent
from cloakroom.runtime.workspace import materialize, create_temp_folder
from cloakroom.schemas import CONTENT_COLUMNS
from cloakroom.sources.inputs import read_table
from cloakroom.sources.stores import Stores
from cloakroom.sources.synthetic import generate_synthetic_patients
from cloakroom.sources.topics import FolderTopic, Topic, as_messages

# Default colors for synthetic records when there is no catalog to sample from.
_BASIC_COLORS = [
    "Black",
    "Blue",
    "Brown",
    "Gray",
    "Green",
    "Orange",
    "Pink",
    "Red",
    "White",
]


def generate_load_records(
    spark: SparkSession, data_dir: str, today: date = date(2024, 1, 31), seed: int = 42
) -> DataFrame:
    """Generate as many synthetic records as `sent_records` has rows, using catalog colors.

    The same seed produces the same records on any cluster.
    """
    n_records = read_table(spark, data_dir, "sent_records").count()
    return generate_synthetic_patients(
        read_table(spark, data_dir, "color_catalog"), n_records, today, seed
    )


def generate_synthetic_records(
    spark: SparkSession, n_records: int, seed: int = 42
) -> DataFrame:
    """Generate valid synthetic patient records, numbered by `sent_id`."""
    colors = spark.range(1).select(F.explode(F.lit(_BASIC_COLORS)).alias("color"))
    records = generate_synthetic_patients(colors, n_records, date.today(), seed)
    return records.withColumnRenamed("record_no", "sent_id")


def flag_random_half(sent_df: DataFrame, seed: int = 42) -> DataFrame:
    """Add a `chosen` flag that marks a deterministic 50% sample keyed on `sent_id`."""
    return sent_df.withColumn("chosen", is_sampled(F.col("sent_id"), 0.5, seed))


def preregister_half(sent_df: DataFrame, stores: Stores) -> DataFrame:
    """Register the people in about half the valid records, so a load has existing and new people."""
    sampled_df = flag_random_half(sent_df).where(
        STORE_RULES.record_fits() & F.col("chosen")
    )
    registry_entries = materialize(issue_ids(sampled_df))
    insert_if_absent(stores.registry, registry_entries)
    return registry_entries


def split_records_in_half(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Flag about half of the sent records for preregistration, leaving the rest as a holdout."""
    sent_df = read_table(spark, data_dir, "sent_records")
    return flag_random_half(sent_df.select("sent_id", *CONTENT_COLUMNS), seed)


def publish_records(
    spark: SparkSession, data_dir: str, topic: Topic | None = None
) -> DataFrame:
    """Publish every sent record as a JSON message, and return the messages read from the topic.

    Records are not validated or filtered here, since the ingest job handles validation.
    """
    topic = topic or FolderTopic(spark, create_temp_folder(spark, "topic"))
    sent_df = read_table(spark, data_dir, "sent_records")
    topic.publish(as_messages(sent_df, F.col("sent_id"), F.col("sent_ts")))
    return decode(topic.read()).select(
        payload_text(F.col("payload")).alias("payload"), *CONTENT_COLUMNS
    )
