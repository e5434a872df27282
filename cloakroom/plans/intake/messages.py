"""Decode, validate and profile incoming messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.payloads import PAYLOAD_KEYS, payload_bytes, payload_text
from cloakroom.operators.records import accepted, decode, rejected, triage
from cloakroom.runtime.workspace import cached, create_temp_folder, side_by_side
from cloakroom.schemas import QUARANTINE_SCHEMA
from cloakroom.sources.inputs import read_messages
from cloakroom.sources.tables import Table, write_table


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivery's name, birth date and colour. Flag malformed payloads without failing.

    Keys are case-sensitive, strings are not trimmed, and non-string values are returned as JSON
    text. `dob` is null unless `dob_text` is a valid date in strict `yyyy-MM-dd` format.
    """
    return decode(read_messages(spark, data_dir)).select(
        "msg_id", "malformed", "name", "dob_text", "dob", "favorite_color"
    )


def write_accepted_and_quarantined(
    messages: DataFrame, private_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write accepted and quarantined records to separate tables, and return both."""
    spark = messages.sparkSession
    quarantine = Table(spark, f"{private_dir}/quarantine", QUARANTINE_SCHEMA)
    with cached(triage(messages).distinct()) as triaged:
        records, quarantined = side_by_side(
            spark,
            lambda: write_table(accepted(triaged), f"{private_dir}/accepted"),
            lambda: quarantine.replace(rejected(triaged)),
        )
    return records, quarantined


def quarantine_invalid_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine messages that fail validation, and return them with the rejection reason.

    The reason is the first failed check, in this order: `malformed_json`, `missing_name`,
    `missing_dob`, `invalid_dob`, `color_too_long`.
    """
    messages = read_messages(spark, data_dir)
    _, quarantined = write_accepted_and_quarantined(
        messages, output_dir or create_temp_folder(spark, "triage")
    )
    payload_size = payload_bytes(F.col("payload")).alias("payload_bytes")
    return quarantined.select("msg_id", "ingest_ts", payload_size, "reason")


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level keys and JSON types in the payloads to detect schema drift.

    Rejected messages are included as long as they are JSON objects. `expected` flags the keys that
    ingestion reads.
    """
    document = F.try_parse_json(payload_text(F.col("payload")))
    fields = F.try_variant_get(document, "$", "map<string, variant>")
    spark_type = F.schema_of_variant("value")
    json_type = (
        F.when(F.col("value").isNull() | (spark_type == "VOID"), "null")
        .when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
    return (
        read_messages(spark, data_dir)
        .select("msg_id", "ingest_ts", F.explode(fields).alias("field_name", "value"))
        .groupBy("field_name", json_type.alias("json_type"))
        .agg(
            F.count_distinct("msg_id").alias("n_messages"),
            F.min("ingest_ts").alias("first_ts"),
            F.max("ingest_ts").alias("last_ts"),
        )
        .withColumn("expected", F.col("field_name").isin(PAYLOAD_KEYS))
    )
