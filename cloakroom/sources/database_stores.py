"""JDBC-backed implementations of the identity registry and the public store.

Executors load all rows through staging tables. The driver only issues set-based SQL statements,
and data values are never interpolated into the SQL text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.operators.identity import distinct_identities
from cloakroom.runtime.workspace import materialize
from cloakroom.schemas import IDENTITY_COLUMNS, PUBLIC_COLUMNS
from cloakroom.sources.database import Database, StagedWrite

# Transfer dates as ISO strings: JDBC's date type is time zone dependent and skips days in 1582.
_REGISTRY_COLUMNS = (
    "r.name, CAST(r.dob AS VARCHAR(10)) AS dob, CAST(r.uuid AS VARCHAR(36)) AS id"
)
_STAGING_KEY_DDL = "name_sha256 CHAR(64), dob VARCHAR(10)"


class _DatabaseTable:
    """Base class for tables with a `uuid` column. Creates the table if it does not exist."""

    def __init__(self, database: Database, table: str, columns_ddl: str):
        self._database = database
        self._table = table
        database.create_if_absent(table, columns_ddl)

    def is_written(self) -> bool:
        return self._database.has_rows(self._table)

    def next_number(self) -> None:
        """Return None: database writes are unversioned, and the primary key detects conflicts."""

    def delete(self, ids_df: DataFrame) -> None:
        """Delete the rows with the given `uuid`s in a single transaction."""
        column_ddl = f"uuid {self._database.dialect.uuid_type}"
        with self._database.staged(
            ids_df.select("uuid"), column_ddl, joined_on="uuid"
        ) as staging_table:
            self._database.execute(self._deletion_of(staging_table))

    def _deletion_of(self, staging_table: str) -> str:
        return f"DELETE FROM {self._table} WHERE uuid IN (SELECT uuid FROM {staging_table})"


class DatabaseRegistry(_DatabaseTable):
    """Identity registry table keyed on name and date of birth.

    Index keys have a length limit, so the key uses the SHA-256 hash of the name. This also ensures
    exact matching, regardless of how the database collation treats case and trailing spaces.
    """

    def __init__(self, database: Database, table: str = "identity_registry"):
        dialect = database.dialect
        super().__init__(
            database,
            table,
            f"name {dialect.name_type} NOT NULL, dob {dialect.dob_type} NOT NULL, "
            f"uuid {dialect.uuid_type} NOT NULL, name_sha256 CHAR(64) NOT NULL, "
            "PRIMARY KEY (name_sha256, dob)",
        )
        self._staged_dob = f"CAST(s.dob AS {dialect.dob_type})"
        self._same_identity = (
            f"r.name_sha256 = s.name_sha256 AND r.dob = {self._staged_dob}"
        )

    def read(self) -> DataFrame:
        query = f"SELECT {_REGISTRY_COLUMNS}, r.uuid FROM {self._table} r"
        return _to_registry_entries(
            self._database.query(query, self._database.uuid_ranges())
        )

    def entries_for(self, records_df: DataFrame) -> DataFrame:
        """Look up the entries for the identities in `records_df` with a single in-database join.

        The result is materialized so that later inserts cannot make new identities look registered.
        """
        num_partitions = self._database.max_connections
        partition_col = F.pmod(F.hash(*IDENTITY_COLUMNS), F.lit(num_partitions)).alias(
            "part"
        )
        keys_df = distinct_identities(records_df).select(*_key_columns(), partition_col)
        columns_ddl = f"{_STAGING_KEY_DDL}, part INT"
        with self._database.staged(
            keys_df, columns_ddl, joined_on="part, name_sha256"
        ) as staging_table:
            query = (
                f"SELECT {_REGISTRY_COLUMNS}, s.part "
                f"FROM {staging_table} s JOIN {self._table} r ON {self._same_identity}"
            )
            matched_df = self._database.query(
                query, [f"part = {n}" for n in range(num_partitions)]
            )
            return materialize(_to_registry_entries(matched_df).distinct())

    def prepare_entries(
        self, entries_df: DataFrame, number: None = None
    ) -> StagedWrite:
        """Stage entries, one per identity, for insertion in a single transaction.

        Existing entries are skipped, so replays are idempotent. An entry that assigns a different
        ID to a registered identity is a conflict, in which case nothing is inserted.
        """
        dialect = self._database.dialect
        # Task retries can stage duplicate rows. Tag each copy with a unique ID for deduplication.
        copy_id = F.java_method(F.lit("java.util.UUID"), F.lit("randomUUID")).alias(
            "copy_id"
        )
        columns_ddl = f"{_STAGING_KEY_DDL}, name {dialect.name_type}, uuid {dialect.uuid_type}, copy_id VARCHAR(36)"

        def build_insert_sql(staging_table: str) -> list[str]:
            return [
                f"INSERT INTO {self._table} (name, dob, uuid, name_sha256) "
                f"SELECT s.name, {self._staged_dob}, s.uuid, s.name_sha256 FROM {staging_table} s "
                f"WHERE NOT EXISTS (SELECT 1 FROM {staging_table} c WHERE c.name_sha256 = s.name_sha256 "
                "AND c.dob = s.dob AND c.copy_id < s.copy_id) "
                f"AND NOT EXISTS (SELECT 1 FROM {self._table} r "
                f"WHERE {self._same_identity} AND r.uuid = s.uuid)"
            ]

        staging_df = entries_df.select(*_key_columns(), "name", "uuid", copy_id)
        return StagedWrite(
            self._database,
            staging_df,
            columns_ddl,
            "name_sha256, dob, copy_id",
            build_insert_sql,
        )

    def append(self, entries_df: DataFrame) -> None:
        with self.prepare_entries(entries_df) as pending:
            pending.commit()


class DatabasePublicStore(_DatabaseTable):
    """Public store table keyed on patient ID."""

    def __init__(self, database: Database, table: str = "public_records"):
        dialect = database.dialect
        self._columns = (
            f"uuid {dialect.uuid_type} NOT NULL, favorite_color {dialect.color_type}"
        )
        super().__init__(database, table, f"{self._columns}, PRIMARY KEY (uuid)")

    def read(self) -> DataFrame:
        query = f"SELECT uuid, favorite_color FROM {self._table}"
        return self._database.query(query, self._database.uuid_ranges()).toDF(
            *PUBLIC_COLUMNS
        )

    def prepare(self, df: DataFrame) -> StagedWrite:
        """Stage an upsert that writes only new or changed rows. IDs in `df` must be unique."""
        # Spark cannot write nulls to Derby text columns, so encode them with a boolean flag.
        color = F.col("favorite_color")
        staging_df = df.select(
            "uuid",
            F.coalesce(color, F.lit("")).alias("favorite_color"),
            color.isNotNull().alias("has_color"),
        )
        table = self._table
        staged_color = "CASE WHEN s.has_color THEN s.favorite_color END"

        def build_upsert_sql(staging_table: str) -> list[str]:
            # Append '.' so that null, empty and space-padded colours compare as different values.
            old_color, new_color = (
                f"COALESCE(CAST({expr} || '.' AS VARCHAR(32672)), '')"
                for expr in ("p.favorite_color", staged_color)
            )
            return [
                f"DELETE FROM {staging_table} s WHERE EXISTS "
                f"(SELECT 1 FROM {table} p WHERE p.uuid = s.uuid AND {old_color} = {new_color})",
                self._deletion_of(staging_table),
                f"INSERT INTO {table} (uuid, favorite_color) "
                f"SELECT DISTINCT s.uuid, {staged_color} FROM {staging_table} s",
            ]

        columns_ddl = f"{self._columns}, has_color BOOLEAN"
        return StagedWrite(
            self._database, staging_df, columns_ddl, "uuid", build_upsert_sql
        )

    def upsert(self, df: DataFrame) -> None:
        with self.prepare(df) as pending:
            pending.commit()


def _key_columns() -> list[Column]:
    return [F.sha2("name", 256).alias("name_sha256"), F.col("dob").cast("string")]


def _to_registry_entries(df: DataFrame) -> DataFrame:
    name, dob, uuid = (F.col(column) for column in df.columns[:3])
    return df.select(
        name.alias("name"), dob.cast("date").alias("dob"), uuid.alias("uuid")
    )
