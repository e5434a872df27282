"""Detect leaked names and birth dates in the public store and redact them from the batch log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.payloads import is_malformed, get_json_field, parse_json_object
from cloakroom.operators.skew import lookup_join
from cloakroom.runtime.workspace import create_temp_folder
from cloakroom.schemas import PUBLIC_SCHEMA, PUBLIC_COLUMNS
from cloakroom.sources.inputs import read_table
from cloakroom.sources.tables import write_table

_MIN_WORD_LENGTH = 3


def scan_public_store_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find public records whose free-text colour contains the patient's name or birth date.

    A name leaks if the colour contains any of its words of three or more letters, ignoring case.
    """
    colors = (
        read_table(spark, data_dir, "public_records")
        .where(F.col("favorite_color").isNotNull())
        .select("uuid", F.lower("favorite_color").alias("text"))
    )
    text = F.col("text")
    leaks_name = F.exists(
        F.split(F.lower("name"), " "),
        lambda word: (F.length(word) >= _MIN_WORD_LENGTH) & text.contains(word),
    )
    leaks_dob = text.contains(F.col("dob").cast("string"))
    return (
        lookup_join(
            read_table(spark, data_dir, "identity_registry"), colors, ["uuid"], "inner"
        )
        .where(leaks_name | leaks_dob)
        .groupBy("uuid")
        .agg(
            F.bool_or(leaks_name).alias("leaks_name"),
            F.bool_or(leaks_dob).alias("leaks_dob"),
        )
    )


def redact(batch_log: DataFrame) -> DataFrame:
    """Drop error messages from the batch log and restrict previews to the public fields.

    Previews are rebuilt from an allowlist of keys rather than scanned for names. The added column
    `preview_findings` classifies each original as `clean`, `identifying` or `unreadable`.
    """

    def classify_preview(preview: Column) -> Column:
        has_pii = preview["name"].isNotNull() | preview["DOB"].isNotNull()
        return (
            F.when(is_malformed(preview), "unreadable")
            .when(has_pii, "identifying")
            .otherwise("clean")
        )

    def redact_preview(preview: Column) -> Column:
        fields = [get_json_field(preview, key).alias(key) for key in PUBLIC_COLUMNS]
        return F.to_json(F.struct(*fields))

    keys = [*PUBLIC_COLUMNS, "name", "DOB"]
    parsed = F.transform("previews", lambda text: parse_json_object(text, keys))
    return batch_log.withColumn("previews", parsed).withColumns(
        {
            "write_errors": F.transform(
                "write_errors", lambda error: error.dropFields("message")
            ),
            "previews": F.transform("previews", redact_preview),
            "preview_findings": F.transform("previews", classify_preview),
        }
    )


def redact_batch_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a redacted copy of the batch log and return one row per redacted preview."""
    redacted = write_table(
        redact(read_table(spark, data_dir, "batch_log").distinct()),
        output_dir or create_temp_folder(spark, "log"),
    )
    previews = F.posexplode(F.arrays_zip("previews", "preview_findings")).alias(
        "index", "item"
    )
    return (
        redacted.select("batch_id", "start_ts", previews)
        .withColumn("fields", F.from_json("item.previews", PUBLIC_SCHEMA))
        .select(
            "batch_id",
            "start_ts",
            (F.col("index") + 1).alias("preview_no"),
            F.col("item.preview_findings").alias("finding"),
            "fields.*",
        )
    )
