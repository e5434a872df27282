"""JDBC database access: connection settings, SQL execution and bulk reads and writes."""

import os
import re
import secrets
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from cloakroom.operators.records import ValidationRules
from cloakroom.runtime.sizes import is_single_process
from cloakroom.sources.tables import WriteConflictError

URL_ENV_VAR = "CLOAKROOM_JDBC_URL"
USER_ENV_VAR = "CLOAKROOM_JDBC_USER"
PASSWORD_ENV_VAR = "CLOAKROOM_JDBC_PASSWORD"

_JDBC_BATCH_SIZE = "10000"

# SQLSTATE codes.
_DERBY_DATABASE_DROPPED = "08006"
_DUPLICATE_KEY = "23505"


class MissingSettingsError(RuntimeError):
    """The database connection has not been configured."""


@dataclass(frozen=True)
class Dialect:
    """Database-specific column types and validation rules for the values they can store."""

    name_type: str
    dob_type: str
    uuid_type: str
    color_type: str
    rules: ValidationRules
    properties: Mapping[str, str] = field(default_factory=dict)


POSTGRESQL = Dialect(
    name_type="TEXT",
    dob_type="DATE",
    uuid_type="UUID",
    color_type="VARCHAR(15)",
    rules=ValidationRules(allows_nul=False),
    properties={
        "driver": "org.postgresql.Driver",
        "stringtype": "unspecified",
        "reWriteBatchedInserts": "true",
        "logServerErrorDetail": "false",
    },
)

# Derby's calendar skips ten days in 1582, so dates are stored as ISO strings. It measures length in
# UTF-16 code units rather than characters, so the color length limit is enforced by validation.
DERBY = Dialect(
    name_type="CLOB",
    dob_type="VARCHAR(10)",
    uuid_type="VARCHAR(36)",
    color_type="VARCHAR(32672)",
    rules=ValidationRules(),
)

_DIALECTS = {"jdbc:postgresql:": POSTGRESQL, "jdbc:derby:": DERBY}


class Database:
    """A PostgreSQL or Derby database. Each bulk read or write uses at most `max_connections`."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        if not url:
            raise MissingSettingsError("the JDBC URL of the database is missing")
        dialects = [
            dialect for prefix, dialect in _DIALECTS.items() if url.startswith(prefix)
        ]
        if not dialects:
            raise ValueError(f"the JDBC URL must start with {' or '.join(_DIALECTS)}")
        self.spark = spark
        self.dialect = dialects[0]
        self.max_connections = max_connections
        self._url = url
        self._properties = {**self.dialect.properties, **(properties or {})}

    @classmethod
    def from_environment(
        cls, spark: SparkSession, environment: Mapping[str, str] = os.environ
    ) -> "Database":
        required = [URL_ENV_VAR, USER_ENV_VAR, PASSWORD_ENV_VAR]
        if missing := [
            variable for variable in required if not environment.get(variable)
        ]:
            raise MissingSettingsError(
                f"set {', '.join(missing)} to connect to the database"
            )
        url, user, password = (environment[variable] for variable in required)
        return cls(spark, url, {"user": user, "password": password})

    def execute(self, *statements: str) -> int:
        """Execute statements in one transaction and return the last one's affected row count."""
        with closing(self._connect(self._url)) as connection:
            connection.setAutoCommit(False)
            try:
                row_counts = [
                    connection.createStatement().executeLargeUpdate(s)
                    for s in statements
                ]
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
        return row_counts[-1]

    def create_if_absent(self, table: str, columns_ddl: str) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*", table):
            raise ValueError(f"not a plain table name: {table!r}")
        with closing(self._connect(self._url)) as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table.lower()
            )
            exists = metadata.getTables(
                None, connection.getSchema(), stored_name, None
            ).next()
        if not exists:
            self.execute(f"CREATE TABLE {table} ({columns_ddl})")

    def has_rows(self, table: str) -> bool:
        with closing(self._connect(self._url)) as connection:
            sql = f"SELECT 1 FROM {table} FETCH FIRST 1 ROWS ONLY"
            return connection.createStatement().executeQuery(sql).next()

    def query(self, sql: str, predicates: Sequence[str]) -> DataFrame:
        """Read a query in parallel, with one partition and connection per predicate."""
        properties = {**self._properties, "fetchsize": _JDBC_BATCH_SIZE}
        return self.spark.read.jdbc(
            self._url, f"({sql}) q", predicates=list(predicates), properties=properties
        )

    def uuid_ranges(self) -> list[str]:
        """Return range predicates on `uuid` that split a table into roughly equal partitions."""
        boundaries = [
            f"'{16**8 * i // self.max_connections:08x}-0000-0000-0000-000000000000'"
            for i in range(1, self.max_connections)
        ]
        lower = ["1 = 1", *[f"uuid >= {boundary}" for boundary in boundaries]]
        upper = [*[f"uuid < {boundary}" for boundary in boundaries], "1 = 1"]
        return [f"{low} AND {high}" for low, high in zip(lower, upper, strict=True)]

    @contextmanager
    def staged(
        self, df: DataFrame, columns_ddl: str, joined_on: str = ""
    ) -> Iterator[str]:
        """Load `df` into a staging table that is dropped on exit. Task retries may duplicate rows.

        The database has no statistics for the new table and may use it as the inner side of a
        nested loop join. Indexing the join keys in `joined_on` avoids quadratic run time.
        """
        table = f"stage_{secrets.token_hex(8)}"
        self.execute(f"CREATE TABLE {table} ({columns_ddl})")
        try:
            writer = df.write.options(
                batchsize=_JDBC_BATCH_SIZE, numPartitions=self.max_connections
            )
            writer.jdbc(self._url, table, mode="append", properties=self._properties)
            if joined_on:
                self.execute(f"CREATE INDEX {table}_key ON {table} ({joined_on})")
            yield table
        finally:
            self.execute(f"DROP TABLE {table}")

    @classmethod
    @contextmanager
    def embedded(cls, spark: SparkSession) -> Iterator["Database"]:
        """Create an in-memory Derby database that is dropped on exit.

        It is visible only to the driver process, so it requires a local-mode session.
        """
        if not is_single_process(spark):
            raise MissingSettingsError(
                "executors cannot reach an embedded database; name a real one"
            )
        system = spark._jvm.java.lang.System
        if system.getProperty("derby.stream.error.file") is None:
            system.setProperty(
                "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
            )
        url = f"jdbc:derby:memory:cloakroom_{secrets.token_hex(8)}"
        database = cls(spark, url)
        database._connect(f"{url};create=true").close()
        try:
            yield database
        finally:
            try:
                database._connect(f"{url};drop=true")
            except Py4JJavaError as exc:
                if exc.java_exception.getSQLState() != _DERBY_DATABASE_DROPPED:
                    raise

    def _connect(self, url: str):
        jvm = self.spark._jvm
        if driver_class := self._properties.get("driver"):
            # Make a JDBC driver loaded via --packages visible outside Spark's class loader.
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                driver_class
            )
        properties = jvm.java.util.Properties()
        for key, value in self._properties.items():
            properties.setProperty(key, value)
        return jvm.java.sql.DriverManager.getConnection(url, properties)


class StagedWrite:
    """A pending write, applied by `commit`. Its staging table is dropped when the context exits."""

    def __init__(
        self,
        database: Database,
        df: DataFrame,
        columns_ddl: str,
        joined_on: str,
        build_statements: Callable[[str], Sequence[str]],
    ):
        self._database = database
        self._cleanup = ExitStack()
        staging_table = self._cleanup.enter_context(
            database.staged(df, columns_ddl, joined_on)
        )
        self._statements = build_statements(staging_table)

    def __enter__(self) -> "StagedWrite":
        return self

    def __exit__(self, *exc_info) -> None:
        self._cleanup.close()

    def commit(self) -> None:
        """Execute the statements in one transaction."""
        try:
            self._database.execute(*self._statements)
        except Py4JJavaError as exc:
            if exc.java_exception.getSQLState() == _DUPLICATE_KEY:
                raise WriteConflictError(
                    "another write has taken one of these keys"
                ) from None
            raise
