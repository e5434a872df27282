"""Identity registry lookups and ID assignment for unregistered identities."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.ids import new_uuid
from cloakroom.operators.skew import lookup_join
from cloakroom.runtime.sizes import materialize_for_size_estimate
from cloakroom.schemas import IDENTITY_COLUMNS, PUBLIC_COLUMNS


def distinct_identities(records: DataFrame) -> DataFrame:
    """Return the distinct (`name`, `dob`) pairs, excluding those with a null."""
    return records.select(*IDENTITY_COLUMNS).dropna().distinct()


def attach_ids(
    records: DataFrame,
    registry: DataFrame,
    how: str = "left",
    costly_rows: bool = False,
) -> DataFrame:
    """Add each record's registered `uuid`, or null. `how="inner"` drops unmatched records."""
    return lookup_join(records, registry, IDENTITY_COLUMNS, how, costly_rows)


def find_registered(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the registry entries for the identities in `records`."""
    return registry.join(distinct_identities(records), IDENTITY_COLUMNS, "left_semi")


def find_unregistered(records: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the distinct identities in `records` that are not in the registry."""
    return distinct_identities(records).join(registry, IDENTITY_COLUMNS, "left_anti")


def issue_ids(records: DataFrame, secret_key: bytes | None = None) -> DataFrame:
    """Return a new registry entry for each distinct identity in `records`."""
    return distinct_identities(records).withColumn("uuid", new_uuid(secret_key))


def identity_links(*stores: DataFrame) -> DataFrame:
    """Return the distinct identity-to-ID mappings across all stores."""
    links = [store.select(*IDENTITY_COLUMNS, "uuid") for store in stores]
    return reduce(DataFrame.union, links).distinct()


def find_assigned_ids(records: DataFrame, *stores: DataFrame) -> DataFrame:
    """Return every distinct `uuid` that any store maps to an identity in `records`."""
    identities = materialize_for_size_estimate(distinct_identities(records))
    links = lookup_join(
        identity_links(*stores),
        identities,
        IDENTITY_COLUMNS,
        "left_semi",
        costly_rows=True,
    )
    return links.select("uuid").distinct()


def anonymize(records: DataFrame) -> DataFrame:
    """Keep only the columns that analysts may see."""
    return records.select(*PUBLIC_COLUMNS)


def preview(df: DataFrame, n_rows: int = 5, keeps_nulls: bool = False) -> DataFrame:
    """Return the first `n_rows` by ID as `json_text`, with only public fields for safe logging."""
    json_text = F.to_json(
        F.struct(*PUBLIC_COLUMNS), {"ignoreNullFields": not keeps_nulls}
    )
    first_rows = anonymize(df).orderBy(*PUBLIC_COLUMNS).limit(n_rows)
    return first_rows.select("uuid", json_text.alias("json_text"))


def filter_requests_by_kind(requests: DataFrame, kind: str) -> DataFrame:
    return requests.where(F.col("kind") == kind)
