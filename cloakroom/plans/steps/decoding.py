"""Ingest steps that turn raw message bytes into validated records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.payloads import encode_payload, parse_date, payload_text
from cloakroom.operators.records import extract_fields, validate
from cloakroom.schemas import CONTENT_COLUMNS
from cloakroom.sources.inputs import read_messages, read_table


def decode_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each delivered payload to text, or null if it is not valid UTF-8."""
    messages = read_messages(spark, data_dir)
    return messages.select("msg_id", payload_text(F.col("payload")).alias("text"))


def extract_json_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three raw JSON fields from each delivered message."""
    messages = read_messages(spark, data_dir)
    return extract_fields(messages).select(
        "msg_id", "name", "dob_text", "favorite_color"
    )


def parse_dob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct birth date string with its row count and parsed date."""
    return (
        extract_fields(read_messages(spark, data_dir))
        .groupBy("dob_text")
        .agg(F.count("*").alias("n_rows"))
        .withColumn("dob", parse_date(F.col("dob_text")))
    )


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first validation rule each message fails, or null if it is valid."""
    messages = read_messages(spark, data_dir)
    return validate(messages).select("msg_id", "reason").distinct()


def encode_json_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each sent record to its JSON payload string."""
    payload = encode_payload(*map(F.col, CONTENT_COLUMNS)).cast("string")
    return read_table(spark, data_dir, "sent_records").select(
        "sent_id", payload.alias("payload")
    )
