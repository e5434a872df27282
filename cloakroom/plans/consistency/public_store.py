"""Reconciliation and repair of the public store against the audit store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.operators.latest import current_colors
from cloakroom.runtime.workspace import materialize
from cloakroom.sources.inputs import read_table
from cloakroom.sources.stores import PublicStore, open_working_stores

STATUSES = ["matched", "different", "missing", "orphan"]


def compare_public(public: DataFrame, master: DataFrame) -> DataFrame:
    """Return `status`, actual `old_color` and expected `new_color` for each ID in either store."""
    actual = public.select("uuid", F.struct("favorite_color").alias("shown"))
    expected = current_colors(master).select(
        "uuid", F.struct("favorite_color").alias("right")
    )
    old_color = F.col("shown.favorite_color")
    new_color = F.col("right.favorite_color")
    status = (
        F.when(F.col("shown").isNull(), "missing")
        .when(F.col("right").isNull(), "orphan")
        .when(old_color.eqNullSafe(new_color), "matched")
        .otherwise("different")
    )
    return expected.join(actual, "uuid", "full").select(
        "uuid",
        status.alias("status"),
        old_color.alias("old_color"),
        new_color.alias("new_color"),
    )


def reconcile_public_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IDs that match, differ, are missing from the public store, or exist only there.

    An ID's expected colour comes from its latest audit record, even if that colour is null.
    """
    comparison = compare_public(
        read_table(spark, data_dir, "public_records"),
        read_table(spark, data_dir, "master_records"),
    )
    counts = comparison.agg(
        *[F.count_if(F.col("status") == name).alias(name) for name in STATUSES]
    )
    return counts.unpivot([], STATUSES, "status", "n_ids")


def repair_public(
    public: PublicStore, master: DataFrame, registry: DataFrame
) -> DataFrame:
    """Upsert and delete public rows to match the audit store, and return the applied changes.

    Rows of registered patients with no audit records are retained.
    """
    registered = registry.select("uuid", F.lit(True).alias("is_registered")).distinct()
    change_type = (
        F.when(F.col("status") == "missing", "inserted")
        .when(F.col("status") == "different", "updated")
        .when(F.col("is_registered").isNull(), "deleted")
    )
    changes = materialize(
        compare_public(public.read(), master)
        .where(F.col("status") != "matched")
        .join(registered, "uuid", "left")
        .select("uuid", change_type.alias("change_type"), "old_color", "new_color")
        .where(F.col("change_type").isNotNull())
    )
    if not changes.isEmpty():
        is_deleted = F.col("change_type") == "deleted"
        public.upsert(
            changes.where(~is_deleted).withColumnRenamed("new_color", "favorite_color")
        )
        public.delete(changes.where(is_deleted).select("uuid"))
    return changes


def repair_public_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair a copy of the public store and return the applied changes."""
    return repair_public(
        open_working_stores(
            spark, data_dir, "public_records", output_dir=output_dir
        ).public,
        read_table(spark, data_dir, "master_records"),
        read_table(spark, data_dir, "identity_registry"),
    )
