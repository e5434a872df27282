"""Patient and staff access requests to the private stores: data exports and access auditing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloakroom.operators.identity import (
    attach_ids,
    find_assigned_ids,
    filter_requests_by_kind,
)
from cloakroom.operators.running import rows_before, with_running_aggregates
from cloakroom.operators.skew import lookup_join
from cloakroom.runtime.sizes import materialize_for_size_estimate
from cloakroom.runtime.workspace import materialize, create_temp_folder
from cloakroom.schemas import CONTENT_COLUMNS, IDENTITY_COLUMNS, RECORD_ORDER
from cloakroom.sources.exports import read_json_lines, write_json_lines
from cloakroom.sources.inputs import read_table


def audit_trails(
    identities: DataFrame, registry: DataFrame, master: DataFrame
) -> DataFrame:
    """Return the audit records for every ID assigned to these identities, numbered per ID."""
    requested_ids = materialize_for_size_estimate(
        find_assigned_ids(identities, registry, master)
    )
    records = master.select("msg_id", "uuid", "ingest_ts", *CONTENT_COLUMNS)
    trails = materialize(lookup_join(records, requested_ids, ["uuid"], "left_semi"))
    return with_running_aggregates(
        trails, ["uuid"], RECORD_ORDER, {"n_earlier": rows_before()}
    ).select(*records.columns, (F.col("n_earlier") + 1).alias("record_no"))


def export_patient_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the requested audit trails as JSON Lines and return the written records."""
    trails = audit_trails(
        filter_requests_by_kind(
            read_table(spark, data_dir, "access_requests"), "export"
        ),
        read_table(spark, data_dir, "identity_registry"),
        read_table(spark, data_dir, "master_records"),
    )
    path = f"{output_dir or create_temp_folder(spark, 'export')}/private/audit_trails"
    write_json_lines(trails, path)
    return read_json_lines(spark, path, trails.schema)


def access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, misses, distinct patients and first-time patients per requester and day.

    A miss is a request with no match in the registry. Many misses or first-time patients suggest
    that the requester is browsing records.
    """
    group_keys = ["requester_id", "request_date"]
    request_counts = (
        read_table(spark, data_dir, "access_requests")
        .withColumn("request_date", F.col("requested_ts").cast("date"))
        .groupBy(*group_keys, *IDENTITY_COLUMNS)
        .agg(F.count("*").alias("n_requests"))
    )
    # With one row per requester, patient and day, the number of days bounds each window partition.
    first_date = F.min("request_date").over(Window.partitionBy("requester_id", "uuid"))
    per_patient = (
        attach_ids(
            request_counts,
            read_table(spark, data_dir, "identity_registry"),
            costly_rows=True,
        )
        .groupBy(*group_keys, "uuid")
        .agg(F.sum("n_requests").alias("n_requests"))
        .withColumn("is_first", F.col("request_date") == first_date)
    )
    is_hit = F.col("uuid").isNotNull()
    return per_patient.groupBy(*group_keys).agg(
        F.sum("n_requests").alias("n_requests"),
        F.sum(F.when(is_hit, 0).otherwise(F.col("n_requests"))).alias("n_misses"),
        F.count_if(is_hit).alias("n_patients"),
        F.count_if(is_hit & F.col("is_first")).alias("n_first_time"),
    )
