"""Parsing and validation of raw messages into patient records."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.evaluation import prevent_inlining
from cloakroom.functions.payloads import (
    ISO_DATE,
    PAYLOAD_KEYS,
    is_malformed,
    get_json_field,
    parse_date,
    parse_json_object,
    payload_text,
)
from cloakroom.schemas import IDENTITY_COLUMNS

RECORD_COLUMNS = ["msg_id", "ingest_ts", *IDENTITY_COLUMNS, "favorite_color"]


@dataclass(frozen=True)
class ValidationRules:
    """Constraints on stored records. Defaults are the color column's width and ISO dates.

    Some databases also reject the NUL character (U+0000).
    """

    max_color_length: int = 15
    date_formats: tuple[str, ...] = (ISO_DATE,)
    allows_nul: bool = True

    def color_fits(self) -> Column:
        return F.col("favorite_color").isNull() | (
            F.length("favorite_color") <= self.max_color_length
        )

    def text_fits(self) -> Column:
        if self.allows_nul:
            return F.lit(True)
        return ~F.concat_ws("", "name", "favorite_color").contains("\0")

    def record_fits(self) -> Column:
        """Return whether a typed record would pass validation if sent as a message."""
        is_complete = F.col("name").isNotNull() & F.col("dob").isNotNull()
        return is_complete & self.color_fits() & self.text_fits()


STORE_RULES = ValidationRules()


def extract_fields(messages: DataFrame) -> DataFrame:
    """Add `malformed`, `name`, `dob_text` and `favorite_color`. Never fails on a bad payload."""
    parsed = parse_json_object(payload_text(F.col("payload")), PAYLOAD_KEYS)
    fields = F.col("_fields")
    return messages.withColumn("_fields", prevent_inlining(parsed)).select(
        *messages.columns,
        is_malformed(fields).alias("malformed"),
        get_json_field(fields, "name").alias("name"),
        get_json_field(fields, "DOB").alias("dob_text"),
        get_json_field(fields, "favorite_color").alias("favorite_color"),
    )


def decode(messages: DataFrame, rules: ValidationRules = STORE_RULES) -> DataFrame:
    """Add the `extract_fields` columns and `dob`, the parsed birth date or null if invalid."""
    return extract_fields(messages).withColumn(
        "dob", parse_date(F.col("dob_text"), rules.date_formats)
    )


def validate(messages: DataFrame, rules: ValidationRules = STORE_RULES) -> DataFrame:
    """Decode messages and add `reason`: the first failed rule, or null if valid."""
    reason = (
        F.when(F.col("malformed"), "malformed_json")
        .when(F.col("name").isNull(), "missing_name")
        .when(F.col("dob_text").isNull(), "missing_dob")
        .when(F.col("dob").isNull(), "invalid_dob")
        .when(~rules.color_fits(), "color_too_long")
        .when(~rules.text_fits(), "unstorable_text")
    )
    return (
        decode(messages, rules)
        .withColumn("reason", reason)
        .drop("malformed", "dob_text")
    )


def triage(messages: DataFrame, rules: ValidationRules = STORE_RULES) -> DataFrame:
    """Validate messages and null out the valid payloads, which make up most of the data size."""
    rejected_payload = F.when(F.col("reason").isNotNull(), F.col("payload"))
    return validate(messages, rules).withColumn("payload", rejected_payload)


def accepted(validated: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return validated.where(F.col("reason").isNull()).select(*RECORD_COLUMNS)


def rejected(validated: DataFrame) -> DataFrame:
    """Return the raw messages to quarantine, with their rejection reason."""
    return validated.where(F.col("reason").isNotNull()).drop(
        *IDENTITY_COLUMNS, "favorite_color"
    )


def extract_valid_records(
    messages: DataFrame, rules: ValidationRules = STORE_RULES
) -> DataFrame:
    """Return one record per valid raw message, without deduplicating redeliveries."""
    return accepted(validate(messages, rules))
