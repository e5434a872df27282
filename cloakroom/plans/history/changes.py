"""Change feed and point-in-time restore for the public store, based on system time.

Snapshots use `ingest_ts` and can be revised by late-arriving records. These jobs use `stored_ts`,
when the data became visible to readers, so their historical results never change.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.times import instant
from cloakroom.operators.latest import current_colors
from cloakroom.operators.running import RunningAggregate, with_running_aggregates
from cloakroom.plans.history.snapshots import DEFAULT_SNAPSHOT_TS
from cloakroom.runtime.workspace import create_temp_folder
from cloakroom.schemas import RECORD_ORDER
from cloakroom.sources.inputs import read_table
from cloakroom.sources.tables import write_table


def build_change_feed(master: DataFrame) -> DataFrame:
    """Derive the public store's inserts and updates by replaying audit records in write order.

    A record produces no change if a newer one was already stored or the colour is unchanged.
    """
    records = master.select("uuid", "stored_ts", *RECORD_ORDER, "favorite_color")
    incoming = F.struct(*RECORD_ORDER, "favorite_color")
    existing = F.col("shown")
    old_color = F.col("shown.favorite_color")
    is_update = (incoming > existing) & ~old_color.eqNullSafe(F.col("favorite_color"))
    aggregates = {"shown": RunningAggregate("max", incoming, "before")}
    return (
        with_running_aggregates(records, ["uuid"], ["stored_ts", "msg_id"], aggregates)
        .where(existing.isNull() | is_update)
        .select(
            "stored_ts",
            "msg_id",
            "uuid",
            F.when(existing.isNull(), "inserted")
            .otherwise("updated")
            .alias("change_type"),
            old_color.alias("old_color"),
            F.col("favorite_color").alias("new_color"),
        )
    )


def public_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the public store's full change feed, which analysts can use to maintain a replica."""
    return build_change_feed(read_table(spark, data_dir, "master_records"))


def restore_public_store(
    spark: SparkSession,
    data_dir: str,
    at: datetime = DEFAULT_SNAPSHOT_TS,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the public store from records stored at or before `at`, to roll back a bad load."""
    stored = read_table(spark, data_dir, "master_records").where(
        F.col("stored_ts") <= instant(at)
    )
    target_dir = output_dir or create_temp_folder(spark, "restored")
    return write_table(current_colors(stored), f"{target_dir}/public_records")
