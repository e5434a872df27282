"""Apply erasure requests to the stores and prevent erased messages from being re-ingested."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.payloads import parse_date_candidates, recover_json_field
from cloakroom.operators.identity import (
    distinct_identities,
    identity_links,
    find_assigned_ids,
    filter_requests_by_kind,
)
from cloakroom.operators.records import extract_fields, rejected, validate
from cloakroom.operators.skew import lookup_join
from cloakroom.runtime.sizes import materialize_for_size_estimate
from cloakroom.runtime.workspace import materialize, side_by_side
from cloakroom.schemas import IDENTITY_COLUMNS, STORE_TABLES
from cloakroom.sources.inputs import read_messages, read_table
from cloakroom.sources.stores import Stores, open_working_stores
from cloakroom.sources.tables import Table


def erasure_list(stores: Stores) -> Table:
    """Return the private tombstone table of erased IDs. It holds no names or birth dates."""
    return Table(stores.spark, f"{stores.private_dir}/erased_ids", "uuid string")


def erase(stores: Stores, subjects: DataFrame) -> list[str]:
    """Delete the data subjects from all stores, under every ID they were ever assigned.

    Their patient and message IDs are tombstoned before any store changes, because deletion removes
    the links used to find them. This lets a rerun complete an interrupted erasure, and lets the
    ingest skip redeliveries of erased messages.

    Returns the superseded folders of earlier runs. They still hold the erased rows, and the erasure
    is complete only once the storage owner has removed them.
    """
    registry = stores.registry.read()
    master = stores.master.read()
    ids = _append_missing_values(
        erasure_list(stores), find_assigned_ids(subjects, registry, master)
    )
    message_ids = _filter_by_ids(master.select("msg_id", "uuid"), ids).select("msg_id")
    if stores.quarantine.is_written():
        aliases = _filter_by_ids(identity_links(registry, master), ids).select(
            *IDENTITY_COLUMNS
        )
        identities = materialize_for_size_estimate(
            distinct_identities(subjects.select(*IDENTITY_COLUMNS).union(aliases))
        )
        message_ids = message_ids.union(
            _find_messages_for_identities(stores.quarantine.read(), identities)
        )
    message_ids = _append_missing_values(stores.erased_messages, message_ids)

    side_by_side(
        stores.spark,
        partial(stores.registry.delete, ids),
        partial(stores.master.delete, ids),
        partial(stores.latest.delete, ids),
        partial(stores.public.delete, ids),
        partial(stores.quarantine.delete, message_ids),
    )
    return stores.purge()


def _find_messages_for_identities(
    messages: DataFrame, identities: DataFrame
) -> DataFrame:
    """Return the `msg_id` of each raw message matching an identity, regardless of reject reason.

    The birth date matches if a replay could parse it to that date in any format. If it cannot be
    parsed, the match is on name alone. Malformed JSON payloads are searched for the two fields.
    """
    name, dob_text = (
        F.when(F.col("malformed"), recover_json_field(F.col("payload"), key)).otherwise(
            F.col(column)
        )
        for key, column in (("name", "name"), ("DOB", "dob_text"))
    )
    fields = extract_fields(messages).withColumns({"name": name, "dob_text": dob_text})
    candidates = fields.withColumn(
        "dob", F.explode_outer(parse_date_candidates(F.col("dob_text")))
    )
    identity_variants = identities.withColumn(
        "dob", F.explode(F.array("dob", F.lit(None)))
    )
    # A struct join key makes the date comparison null-safe.
    join_key = F.struct(*IDENTITY_COLUMNS).alias("person")
    return lookup_join(
        candidates.where(F.col("name").isNotNull()).select("msg_id", join_key),
        identity_variants.select(join_key).distinct(),
        ["person"],
        "left_semi",
        costly_rows=True,
    ).select("msg_id")


def _filter_by_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    return lookup_join(df, ids, ["uuid"], "left_semi")


def _append_missing_values(table: Table, values: DataFrame) -> DataFrame:
    table.append_any(values.distinct().join(table.read(), values.columns, "left_anti"))
    return table.read()


def _erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_requests_by_kind(
        read_table(spark, data_dir, "access_requests"), "erase"
    )


def erase_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the erasure requests to copies of the stores and count the remaining rows per ID.

    All rows of an erased ID are deleted, including those stored under another spelling.
    """
    stores = open_working_stores(spark, data_dir, *STORE_TABLES, output_dir=output_dir)
    erase(stores, _erasure_requests(spark, data_dir))

    tables = {
        "n_registry": stores.registry,
        "n_master": stores.master,
        "n_public": stores.public,
    }
    tagged_ids = erasure_list(stores).read().withColumn("counts_as", F.lit("erased"))
    for column, table in tables.items():
        tagged_ids = tagged_ids.union(table.read().select("uuid", F.lit(column)))
    return tagged_ids.groupBy("uuid").agg(
        F.bool_or(F.col("counts_as") == "erased").alias("erased"),
        *[F.count_if(F.col("counts_as") == column).alias(column) for column in tables],
    )


def erase_quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the erasure requests and return the quarantined messages that were deleted.

    A rejected message has no patient ID. It is matched on any name of an erased patient, combined
    with either their birth date in any component order or no parseable date. It is also matched on
    `msg_id` if a replay has stored it among that patient's records.
    """
    stores = open_working_stores(spark, data_dir, "identity_registry", "master_records")
    quarantined = materialize(
        rejected(validate(read_messages(spark, data_dir))).distinct()
    )
    stores.quarantine.append(quarantined)
    erase(stores, _erasure_requests(spark, data_dir))
    removed = quarantined.join(stores.quarantine.read(), "msg_id", "left_anti")
    return removed.select("msg_id", "ingest_ts", "reason")
