"""SCD Type 2 version history: every audit record with its validity period.

A period includes `valid_from` and excludes `valid_to`. Each patient's latest period is open-ended.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.times import instant
from cloakroom.operators.identity import attach_ids
from cloakroom.operators.records import extract_valid_records
from cloakroom.operators.running import (
    RunningAggregate,
    rows_before,
    with_running_aggregates,
)
from cloakroom.operators.skew import lookup_join
from cloakroom.runtime.sizes import materialize_for_size_estimate
from cloakroom.runtime.workspace import materialize, create_temp_folder
from cloakroom.schemas import CONTENT_COLUMNS, RECORD_ORDER
from cloakroom.sources.inputs import read_messages, read_table
from cloakroom.sources.tables import KeyedTable

HISTORY_SCHEMA = (
    "msg_id bigint, uuid string, name string, dob date, favorite_color string, "
    "version_no bigint, valid_from timestamp_ntz, valid_to timestamp_ntz"
)

_VERSION_ORDER = ["valid_from", "msg_id"]


def open_history(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, HISTORY_SCHEMA, key=["msg_id"])


def build_versions(master: DataFrame) -> DataFrame:
    """Build one version for each distinct audit record."""
    versions = with_running_aggregates(
        _to_unnumbered_versions(master),
        ["uuid"],
        _VERSION_ORDER,
        _version_window_aggregates(),
    )
    return versions.withColumn("version_no", F.col("n_earlier") + 1).drop("n_earlier")


def merge_versions(history: KeyedTable, records: DataFrame) -> int:
    """Merge new records into the history and return the number of versions written.

    Only versions from each patient's earliest incoming record onwards are re-sorted, and only
    those whose `valid_to` or `version_no` changed are rewritten.
    """
    affected = _get_affected_versions(
        history.read(), materialize(_to_unnumbered_versions(records))
    )
    old_version_no = F.col("old.version_no")
    aggregates = _version_window_aggregates() | {
        "least_before": RunningAggregate("min", old_version_no, "before"),
        "least_after": RunningAggregate("min", old_version_no, "after"),
    }
    first_version_no = F.coalesce(
        F.least("least_before", old_version_no, "least_after"), F.lit(1)
    )
    return history.append_any(
        with_running_aggregates(affected, ["uuid"], _VERSION_ORDER, aggregates)
        .withColumn("version_no", first_version_no + F.col("n_earlier"))
        .where(~F.struct("version_no", "valid_to").eqNullSafe(F.col("old")))
    )


def _get_affected_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the new versions and the existing versions they may affect.

    Existing versions carry their `version_no` and `valid_to` in `old`. The incoming ID and time
    ranges prune most of the history before the joins. Incoming duplicates may remain in the result.
    """

    def ends_at_or_after(ts: Column) -> Column:
        return F.col("valid_to").isNull() | (F.col("valid_to") >= ts)

    [(min_id, max_id, min_ts)] = incoming.agg(
        F.min("msg_id"), F.max("msg_id"), F.min("valid_from")
    ).collect()
    existing_in_range = existing.where(F.col("msg_id").between(min_id, max_id))
    match_candidates, new_out_of_range = _split_by_msg_id_range(
        incoming, existing_in_range
    )
    new_in_range = match_candidates.distinct().join(
        existing_in_range, "msg_id", "left_anti"
    )

    recent = existing.where(ends_at_or_after(instant(min_ts or datetime.max)))
    start_times = incoming.groupBy("uuid").agg(F.min("valid_from").alias("tail_start"))
    affected = (
        lookup_join(
            recent, materialize_for_size_estimate(start_times), ["uuid"], "inner"
        )
        .where(ends_at_or_after(F.col("tail_start")))
        .select(*new_in_range.columns, F.struct("version_no", "valid_to").alias("old"))
    )
    combined = materialize(affected.unionByName(new_in_range, allowMissingColumns=True))
    return combined.unionByName(new_out_of_range, allowMissingColumns=True)


def _split_by_msg_id_range(
    df: DataFrame, other_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows within `other_df`'s `msg_id` range and the rest, which cannot match."""
    [(min_id, max_id)] = other_df.agg(F.min("msg_id"), F.max("msg_id")).collect()
    is_in_range = F.col("msg_id").between(min_id, max_id)
    return df.where(is_in_range), df.where(~F.coalesce(is_in_range, F.lit(False)))


def _to_unnumbered_versions(records: DataFrame) -> DataFrame:
    return records.select(
        "msg_id", "uuid", *CONTENT_COLUMNS, F.col("ingest_ts").alias("valid_from")
    )


def _version_window_aggregates() -> dict[str, RunningAggregate]:
    return {
        "n_earlier": rows_before(),
        "valid_to": RunningAggregate("min", F.col("valid_from"), "after"),
    }


def history_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the version history of the audit store and return it.

    Every record is a version, even if its colour is unchanged or a timestamp tie gives it an empty
    validity period.
    """
    history = open_history(spark, output_dir or create_temp_folder(spark, "history"))
    return history.replace(
        build_versions(read_table(spark, data_dir, "master_records"))
    )


def history_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge registered people's pending messages and return the history with a `change_type`.

    The history is first built from the audit store, unless it already exists in `output_dir`.
    """
    history = open_history(spark, output_dir or create_temp_folder(spark, "history"))
    if not history.is_written():
        history.replace(build_versions(read_table(spark, data_dir, "master_records")))
    records = attach_ids(
        extract_valid_records(read_messages(spark, data_dir)),
        read_table(spark, data_dir, "identity_registry"),
        "inner",
        costly_rows=True,
    )
    commit_number = history.next_number()
    existing = history.read()
    merge_versions(history, records)
    return _with_change_type(existing, history.written_since(commit_number))


def _with_change_type(existing: DataFrame, upserted: DataFrame) -> DataFrame:
    """Return the merged history, using one join to apply updates and derive `change_type`."""
    version = F.struct("uuid", "favorite_color", "valid_from", "valid_to")
    match_candidates, new_out_of_range = _split_by_msg_id_range(
        upserted.select("msg_id", version.alias("after")), existing
    )
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(
            F.col("version.valid_to").eqNullSafe(F.col("before.valid_to")), "unchanged"
        )
        .otherwise("shortened")
    )
    return (
        existing.select("msg_id", version.alias("before"))
        .join(match_candidates, "msg_id", "full")
        .unionByName(new_out_of_range, allowMissingColumns=True)
        .withColumn("version", F.coalesce("after", "before"))
        .select("msg_id", "version.*", change_type.alias("change_type"))
    )


def history_color_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a pseudonymous history, collapsing consecutive same-colour records into one period."""
    records = read_table(spark, data_dir, "master_records").select(
        "uuid", *RECORD_ORDER, "favorite_color"
    )
    record_aggregates = {
        "previous": RunningAggregate(
            "max", F.struct(*RECORD_ORDER, "favorite_color"), "before"
        ),
        "n_later": RunningAggregate("sum", F.lit(1), "after"),
    }
    is_same_color = F.col("previous.favorite_color").eqNullSafe(F.col("favorite_color"))
    period_starts = materialize(
        with_running_aggregates(records, ["uuid"], RECORD_ORDER, record_aggregates)
        .where(F.col("previous").isNull() | ~is_same_color)
        .select(*records.columns, (F.col("n_later") + 1).alias("n_remaining"))
    )
    period_aggregates = {
        "n_earlier": rows_before(),
        "valid_to": RunningAggregate("min", F.col("ingest_ts"), "after"),
        "n_beyond": RunningAggregate("max", F.col("n_remaining"), "after"),
    }
    return with_running_aggregates(
        period_starts, ["uuid"], RECORD_ORDER, period_aggregates, has_copies=False
    ).select(
        "uuid",
        (F.col("n_earlier") + 1).alias("spell_no"),
        "favorite_color",
        (F.col("n_remaining") - F.zeroifnull("n_beyond")).alias("n_records"),
        F.col("ingest_ts").alias("valid_from"),
        "valid_to",
    )
