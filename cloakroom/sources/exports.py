"""JSON Lines and CSV readers and writers for exports, configured for lossless round trips.

The writers fail if the output path already exists.
"""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "lineSep": "\n"}

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_json_lines(rows: DataFrame, path: str) -> None:
    rows.write.options(**_JSON_OPTIONS, ignoreNullFields="false").json(path)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    return (
        spark.read.schema(schema).options(**_JSON_OPTIONS, mode="FAILFAST").json(path)
    )


def write_csv(rows: DataFrame, path: str) -> None:
    """Write CSV with a header. Nulls become empty fields, and empty strings are quoted."""
    rows.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    # An unquoted empty field is read as null regardless of `nullValue`. A quoted one is only
    # preserved as an empty string if `nullValue` is a sentinel that never occurs in the data.
    options = {
        "nullValue": secrets.token_hex(16),
        "multiLine": "true",
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(path)
