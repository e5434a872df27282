"""Data releases for analysts, job logs and external recipients."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.draws import is_sampled, laplace_noise
from cloakroom.functions.ids import hmac_sha256
from cloakroom.operators.identity import preview
from cloakroom.operators.latest import current_colors
from cloakroom.runtime.sizes import fits_broadcast
from cloakroom.runtime.workspace import create_temp_folder
from cloakroom.sources.exports import read_csv, write_csv
from cloakroom.sources.inputs import read_table
from cloakroom.sources.tables import write_table

# For demo runs only. Each real recipient needs its own secret key.
DEMO_RECIPIENT_KEY = b"\x02" * 64

RELEASE_SCHEMA = "release_id string, favorite_color string"


def public_color_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients per color and color family. Free text and nulls get the family `unlisted`."""
    public = read_table(spark, data_dir, "public_records")
    catalog = read_table(spark, data_dir, "color_catalog").toDF(
        "favorite_color", "color_family"
    )
    color_counts = (
        public.groupBy("favorite_color")
        .agg(F.count("*").alias("n_patients"))
        .join(catalog, "favorite_color", "left")
        .fillna({"color_family": "unlisted"})
    )
    family_counts = color_counts.groupBy("color_family").agg(
        F.sum("n_patients").alias("family_patients")
    )
    # The family count is bounded by the catalog's row count plus one, regardless of free text.
    if fits_broadcast(catalog):
        family_counts = F.broadcast(family_counts)
    share = F.col("n_patients") / public.select(F.count("*")).scalar()
    return color_counts.join(family_counts, "color_family").select(
        "favorite_color",
        "color_family",
        "n_patients",
        "family_patients",
        share.alias("share"),
    )


def noisy_color_counts(
    spark: SparkSession, data_dir: str, epsilon: float = 1.0
) -> DataFrame:
    """Count patients per catalog color under differential privacy with budget `epsilon`.

    Each patient contributes to at most one count, and the output rows come from the catalog rather
    than the data. The noise is seeded at call time, so re-evaluating the result leaks nothing more.
    """
    public = read_table(spark, data_dir, "public_records")
    counts = public.groupBy(F.col("favorite_color").alias("color")).count()
    noise = laplace_noise(F.col("color"), 1 / epsilon, secrets.token_bytes(32))
    return (
        read_table(spark, data_dir, "color_catalog")
        .join(counts, "color", "left")
        .select(
            "color",
            "color_family",
            (F.zeroifnull("count") + noise).alias("noisy_count"),
        )
    )


def write_pseudonymized_release(
    public: DataFrame, recipient_key: bytes, release_path: str, mapping_path: str
) -> DataFrame:
    """Write the recipient's private ID-to-pseudonym mapping, then the pseudonymized CSV release."""
    rekeyed = public.withColumn("release_id", hmac_sha256(F.col("uuid"), recipient_key))
    write_table(rekeyed.select("uuid", "release_id"), mapping_path)
    # Reorder the rows; in the store's original order, two releases could be linked by position.
    shuffled = rekeyed.repartition("release_id").sortWithinPartitions("release_id")
    write_csv(shuffled.select("release_id", "favorite_color"), release_path)
    return read_csv(public.sparkSession, release_path, RELEASE_SCHEMA)


def rekey_public_release(
    spark: SparkSession,
    data_dir: str,
    recipient_key: bytes = DEMO_RECIPIENT_KEY,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the public store with recipient-specific IDs, so no two recipients share an ID.

    Each `release_id` is the HMAC-SHA256 of the patient ID under the recipient's key.
    """
    base_dir = output_dir or create_temp_folder(spark, "rekey")
    public = read_table(spark, data_dir, "public_records")
    release_path = f"{base_dir}/release"
    mapping_path = f"{base_dir}/private/mapping"
    return write_pseudonymized_release(
        public, recipient_key, release_path, mapping_path
    )


def sample_patient_histories(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Return full pseudonymized histories for a patient sample that is stable across runs."""
    return (
        read_table(spark, data_dir, "master_records")
        .where(is_sampled(F.col("uuid"), fraction, seed))
        .select("msg_id", "uuid", "ingest_ts", "favorite_color")
        .distinct()
    )


def preview_public_json(
    spark: SparkSession, data_dir: str, n_rows: int = 5
) -> DataFrame:
    """Preview `n_rows` patients and their current color as JSON, without identifying fields."""
    return preview(
        current_colors(read_table(spark, data_dir, "master_records")), n_rows
    )
