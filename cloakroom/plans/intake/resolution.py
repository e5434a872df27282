"""Resolve identities against the registry and upsert the colours of known patients."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.operators.identity import attach_ids
from cloakroom.operators.latest import current_colors, latest_per_key
from cloakroom.operators.records import extract_valid_records
from cloakroom.schemas import IDENTITY_COLUMNS
from cloakroom.sources.inputs import read_messages, read_table
from cloakroom.sources.stores import open_working_stores
from cloakroom.sources.tables import KeyedTable


def resolve_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted message with its registered patient ID, if any. Modifies no store."""
    records = extract_valid_records(read_messages(spark, data_dir))
    registry = read_table(spark, data_dir, "identity_registry")
    return attach_ids(
        records.drop("ingest_ts").distinct(), registry, costly_rows=True
    ).select(
        "msg_id",
        *IDENTITY_COLUMNS,
        "favorite_color",
        "uuid",
        F.col("uuid").isNotNull().alias("is_known")
    )


def get_latest_known_colors(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Return each known patient's latest colour, deduplicating before the join to avoid skew."""
    return current_colors(
        latest_per_key(records, IDENTITY_COLUMNS).join(registry, IDENTITY_COLUMNS)
    )


def merge_known_patients(
    messages: DataFrame, registry: DataFrame, public_store: KeyedTable
) -> None:
    """Upsert known patients' colours into the public store. Only their rows are written."""
    public_store.upsert(
        get_latest_known_colors(extract_valid_records(messages), registry)
    )


def upsert_known_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert known patients into a copy of the public store, and return its rows with `change_type`.

    Name variants that share an ID are treated as one patient. The latest message takes precedence,
    even if its colour is null.
    """
    stores = open_working_stores(
        spark, data_dir, "public_records", output_dir=output_dir
    )
    merge_known_patients(
        read_messages(spark, data_dir),
        read_table(spark, data_dir, "identity_registry"),
        stores.public,
    )
    before = read_table(spark, data_dir, "public_records").select(
        "uuid", F.struct("favorite_color").alias("before")
    )
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(
            F.col("favorite_color").eqNullSafe(F.col("before.favorite_color")),
            "unchanged",
        )
        .otherwise("updated")
    )
    return (
        stores.public.read()
        .join(before, "uuid", "left")
        .select("uuid", "favorite_color", change_type.alias("change_type"))
    )
