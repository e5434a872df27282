"""The private and public stores maintained by the ingest pipeline."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom import schemas
from cloakroom.functions.times import timestamp_to_seconds
from cloakroom.operators.records import STORE_RULES, ValidationRules
from cloakroom.runtime.workspace import create_temp_folder, side_by_side
from cloakroom.sources.database import Database, StagedWrite
from cloakroom.sources.database_stores import DatabasePublicStore, DatabaseRegistry
from cloakroom.sources.inputs import read_table
from cloakroom.sources.tables import KeyedTable, PendingWrite, Table

_MASTER_STORE_SCHEMA = (
    f"{schemas.MASTER_SCHEMA}, imported boolean, ingest_second bigint"
)
_LATEST_SCHEMA = f"{schemas.PUBLIC_SCHEMA}, ingest_ts timestamp_ntz, msg_id bigint, ingest_second bigint"
_ATTEMPTS_SCHEMA = (
    f"{schemas.BATCH_LOG_SCHEMA}, oldest_ingest_ts timestamp_ntz, n_accepted bigint, n_rejected bigint, "
    "n_new bigint"
)


class RegistryTable(Table):
    """Parquet-backed identity registry."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.REGISTRY_SCHEMA)

    def entries_for(self, records_df: DataFrame) -> DataFrame:
        """Return the full registry, since there is no index to look up individual identities."""
        return self.read()

    def prepare_entries(self, entries_df: DataFrame, number: int) -> PendingWrite:
        """Stage new identities. Concurrent writes conflict only if they add any of the same ones."""
        pending = self.prepare(entries_df, number)

        def has_no_identity_conflict(newer_versions: range) -> bool:
            added_df = reduce(
                DataFrame.union,
                [self.scan([self.folder_of(v)]) for v in newer_versions],
            )
            return added_df.join(
                pending.read(), schemas.IDENTITY_COLUMNS, "left_semi"
            ).isEmpty()

        pending.may_follow = has_no_identity_conflict
        return pending


Registry = RegistryTable | DatabaseRegistry
PublicStore = KeyedTable | DatabasePublicStore
UncommittedWrite = PendingWrite | StagedWrite


@dataclass(frozen=True)
class Stores:
    """The output tables of the ingest pipeline.

    - `registry` (private) maps a name and date of birth to a stable patient ID.
    - `master` (private) holds every accepted record in full. Its `imported` column flags rows
      loaded from existing stores, and `ingest_second` lets readers skip old files.
    - `latest` (private) holds the latest record per ID, for comparison with late-arriving messages.
    - `quarantine` (private) holds every rejected message in raw form, with the rejection reason.
    - `erased_messages` (private) holds only the IDs of messages that were erased on request.
    - `batch_log` (private) records every batch attempt, if batch logging is enabled.
    - `public` holds only each patient ID and its current colour.

    `rules` are the validation rules a message must pass to be accepted into these stores.
    """

    spark: SparkSession
    private_dir: str
    registry: Registry
    master: Table
    latest: KeyedTable
    quarantine: Table
    erased_messages: Table
    batch_log: Table
    public: PublicStore
    rules: ValidationRules = STORE_RULES

    @classmethod
    def open(cls, spark: SparkSession, private_dir: str, public_dir: str) -> "Stores":
        """Open Parquet stores (empty if new) in two directories to allow separate access control."""
        private = private_dir.rstrip("/") + "/"
        public = public_dir.rstrip("/") + "/"
        if private.startswith(public) or public.startswith(private):
            raise ValueError(
                "the private and the public folder must not contain each other"
            )
        return cls(
            spark=spark,
            private_dir=private_dir,
            registry=RegistryTable(spark, f"{private}identity_registry"),
            master=Table(spark, f"{private}master_records", _MASTER_STORE_SCHEMA),
            latest=KeyedTable(
                spark, f"{private}latest_records", _LATEST_SCHEMA, key=["uuid"]
            ),
            quarantine=Table(spark, f"{private}quarantine", schemas.QUARANTINE_SCHEMA),
            erased_messages=Table(spark, f"{private}erased_messages", "msg_id bigint"),
            batch_log=Table(spark, f"{private}batch_log", _ATTEMPTS_SCHEMA),
            public=KeyedTable(
                spark, f"{public}public_records", schemas.PUBLIC_SCHEMA, key=["uuid"]
            ),
        )

    @classmethod
    def under(cls, spark: SparkSession, base_dir: str) -> "Stores":
        """Open the stores in the `private` and `public` subdirectories of `base_dir`."""
        return cls.open(spark, f"{base_dir}/private", f"{base_dir}/public")

    def in_database(
        self,
        database: Database,
        registry_table: str = "identity_registry",
        public_table: str = "public_records",
    ) -> "Stores":
        """Return a copy with the registry and the public store backed by database tables."""
        return replace(
            self,
            registry=DatabaseRegistry(database, registry_table),
            public=DatabasePublicStore(database, public_table),
            rules=database.dialect.rules,
        )

    def parquet_tables(self) -> list[Table]:
        stores = [self.registry, self.master, self.latest, self.quarantine, self.public]
        return [
            store for store in [*stores, self.batch_log] if isinstance(store, Table)
        ]

    def purge(self) -> list[str]:
        """Delete this run's superseded Parquet directories and return those left by earlier runs."""
        return [path for table in self.parquet_tables() for path in table.purge()]

    def take_over(
        self,
        identity_registry: DataFrame | None = None,
        master_records: DataFrame | None = None,
        public_records: DataFrame | None = None,
    ) -> None:
        """Bootstrap empty stores with data from existing ones."""
        writes = []
        if identity_registry is not None:
            writes.append(lambda: self.registry.append(identity_registry))
        if master_records is not None:
            writes.append(
                lambda: self.master.append(
                    as_master_rows(master_records, imported=True)
                )
            )
        if public_records is not None:
            writes.append(lambda: self.public.upsert(public_records))
        side_by_side(self.spark, *writes)


def as_master_rows(records_df: DataFrame, imported: bool) -> DataFrame:
    """Add the master store's `ingest_second` and `imported` metadata columns to audit records."""
    return with_ingest_second(records_df).withColumn("imported", F.lit(imported))


def with_ingest_second(records_df: DataFrame) -> DataFrame:
    return records_df.withColumn(
        "ingest_second", timestamp_to_seconds(F.col("ingest_ts"))
    )


def copy_missing_tables(stores: Stores, data_dir: str, tables: Sequence[str]) -> None:
    """Copy the given input tables into their stores, skipping stores that were already written."""
    stores_by_table = {
        "identity_registry": stores.registry,
        "master_records": stores.master,
        "public_records": stores.public,
    }
    missing = [table for table in tables if not stores_by_table[table].is_written()]
    stores.take_over(
        **{table: read_table(stores.spark, data_dir, table) for table in missing}
    )


def open_working_stores(
    spark: SparkSession, data_dir: str, *tables: str, output_dir: str | None = None
) -> Stores:
    """Open stores seeded with copies of the given input tables. The inputs are never modified.

    The stores are temporary unless `output_dir` is set, in which case later runs resume from them.
    """
    stores = Stores.under(spark, output_dir or create_temp_folder(spark, "stores"))
    copy_missing_tables(stores, data_dir, tables)
    return stores
