"""Versioned Parquet tables with atomic commits.

Spark writes to a hidden staging directory, which is committed by renaming it to the table's next
version number. Only one writer can claim a version. Writes never modify or delete existing files,
so a DataFrame reads a stable snapshot. Like Spark checkpoints, this requires atomic renames.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cloakroom.operators.latest import latest_per_key
from cloakroom.operators.skew import lookup_join
from cloakroom.runtime.files import Folder, OwnedFolder

# Per-version metadata files: the commit note, and the version below which all writes are superseded.
_NOTE, _REPLACES = "_note", "_replaces"

_WRITE_OPTIONS = {
    # IDs are random hex strings, which Parquet's default codec does not compress.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # Small pages let scans skip most of a file even if a few late rows widen its timestamp range.
    "parquet.page.row.count.limit": "4096",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


class WriteConflictError(RuntimeError):
    """Raised when a concurrent writer has modified the store since this write was computed."""


@dataclass
class PendingWrite:
    """A staged write, invisible to readers and discarded if its `with` block exits without a commit.

    `may_follow` returns whether it is safe to commit after the given concurrently committed versions.
    If `note` is None, the table's last commit note is carried forward.
    """

    table: "Table"
    folder: OwnedFolder
    number: int
    note: str | None
    may_follow: Callable[[range], bool] = lambda newer_versions: False

    def __enter__(self) -> "PendingWrite":
        return self

    def __exit__(self, *exc_info) -> None:
        if self.folder.path != self.table.folder_of(self.number):
            self.folder.remove()

    def read(self) -> DataFrame:
        return self.table.scan([self.folder.path])

    def commit(self) -> None:
        while True:
            if newer_versions := range(self.number, self.table.next_number()):
                if not self.may_follow(newer_versions):
                    raise WriteConflictError(
                        f"another writer has changed {self.table.path}"
                    )
                self.number = newer_versions.stop
            if self.note != "":
                self.folder.write_text(_NOTE, self.note or self.table.last_note())
            if self.folder.move_to(self.table.folder_of(self.number)):
                return


class Table:
    """An append-oriented Parquet table with optimistic concurrency control.

    For a read-modify-write, call `next_number()` before reading and pass that version as `number`.
    The commit then fails if another writer has committed in the meantime.
    """

    write_options = _WRITE_OPTIONS

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self._root = Folder(spark, path)
        self.path = self._root.path
        self._own_folders: list[OwnedFolder] = []
        self._replaces = cache(
            lambda version: self._root.read_text(f"{version:010d}/{_REPLACES}")
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one preceding version `before`. Later writes are not seen."""
        return self.versions(before)

    def versions(self, before: int | None = None) -> DataFrame:
        """Union all active versions. The first may be partitioned, so it is scanned separately."""
        paths = self.current_folders(before)
        base_df = self.scan(paths[:1])
        return base_df.unionByName(self.scan(paths[1:])) if paths[1:] else base_df

    def scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            # The optimizer treats this as an empty relation and prunes joins and unions with it.
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).where("false").select(*null_cols)
        return (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def is_written(self) -> bool:
        return self.next_number() > 0

    def next_number(self) -> int:
        return max(self._numbers(), default=-1) + 1

    def last_note(self) -> str:
        """Return the latest version's commit note, which writers use to track their progress."""
        return self._root.read_text(f"{self.next_number() - 1:010d}/{_NOTE}")

    def folder_of(self, number: int) -> str:
        return f"{self.path}/{number:010d}"

    def current_folders(self, before: int | None = None) -> list[str]:
        """Return the paths of the latest overwrite, if any, then the versions it does not supersede."""
        versions = [v for v in self._numbers() if before is None or v < before]
        if (
            base_version := next(filter(self._replaces, reversed(versions)), None)
        ) is not None:
            min_active_version = int(self._replaces(base_version))
            versions = [
                base_version,
                *[v for v in versions if min_active_version <= v != base_version],
            ]
        return [self.folder_of(v) for v in versions]

    def is_current_file(self) -> Column:
        """Return a predicate that filters out already superseded files under `path`."""
        min_active_version = min(self.current_folders(), default="").rpartition("/")[2]
        return _write_name() >= min_active_version

    def prepare(
        self,
        df: DataFrame,
        number: int | None = None,
        note: str | None = "",
        replaces: bool = False,
        partition_by: Sequence[str] = (),
    ) -> PendingWrite:
        """Write `df` to a staging directory and return a `PendingWrite` for the caller to commit."""
        number = self.next_number() if number is None else number
        staging_dir = OwnedFolder(self.spark, f"{self.path}/_pending", "")
        try:
            writer = df.select(*self.schema.names, *partition_by).write.partitionBy(
                *partition_by
            )
            writer.options(**self.write_options).mode("append").parquet(
                staging_dir.path
            )
            if replaces:
                staging_dir.write_text(_REPLACES, str(number))
        except BaseException:
            staging_dir.remove()
            raise
        self._own_folders.append(staging_dir)
        return PendingWrite(self, staging_dir, number, note)

    def prepare_rewrite(
        self, df: DataFrame, number: int, partition_by: Sequence[str] = ()
    ) -> PendingWrite:
        """Stage the data preceding version `number` in a new layout. Allows concurrent appends."""
        pending = self.prepare(
            df, number, note=None, replaces=True, partition_by=partition_by
        )
        pending.may_follow = lambda newer_versions: not any(
            map(self._replaces, newer_versions)
        )
        return pending

    def append(self, df: DataFrame, note: str = "", number: int | None = None) -> None:
        with self.prepare(df, number, note) as pending:
            pending.commit()

    def append_any(self, df: DataFrame) -> int:
        """Append `df` and return its row count. Nothing is committed if it is empty."""
        with self.prepare(df) as pending:
            if num_rows := pending.read().count():
                pending.commit()
        return num_rows

    def replace(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows.

        If `number` is given, `df` is assumed to be a subset of the table and the commit note is kept.
        """
        with self.prepare(
            df, number, "" if number is None else None, replaces=True
        ) as pending:
            pending.commit()
        return pending.read()

    def delete(self, keys_df: DataFrame) -> None:
        """Rewrite the table without the rows matching `keys_df`, if any. Keys must be distinct."""
        version, df = self.next_number(), self.read()
        existing_keys_df = df.select(*keys_df.columns).distinct()
        if not existing_keys_df.join(keys_df, keys_df.columns, "left_semi").isEmpty():
            self.replace(
                lookup_join(df, keys_df, keys_df.columns, "left_anti"), version
            )

    def compact(self) -> None:
        """Compact the table into a single directory that any Parquet reader can read directly."""
        if version := self.next_number():
            with self.prepare_rewrite(self.read(before=version), version) as pending:
                pending.commit()

    def purge(self) -> list[str]:
        """Delete the superseded directories written by this instance and return the remaining ones.

        Intended for data erasure. Breaks reads that started before the directories were superseded.
        """
        superseded = set(map(self.folder_of, self._numbers())) - set(
            self.current_folders()
        )
        for folder in self._own_folders:
            if folder.path in superseded:
                folder.remove()
        return sorted(superseded - {folder.path for folder in self._own_folders})

    def _numbers(self) -> list[int]:
        return sorted(int(name) for name in self._root.names() if name.isdigit())


class KeyedTable(Table):
    """A merge-on-read table with one row per key and last-write-wins semantics."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        super().__init__(spark, path, schema)
        self.key = list(key)

    def upsert(self, df: DataFrame, note: str = "") -> None:
        """Insert or update rows without rewriting existing data. Keys in `df` must be unique."""
        self.append(df, note)

    def read(self, before: int | None = None) -> DataFrame:
        paths = self.current_folders(before)
        base_df = self.scan(paths[:1])
        if not paths[1:]:
            return base_df
        updates_df = self.scan(paths[1:])
        join_condition = [
            base_df[column].eqNullSafe(updates_df[column]) for column in self.key
        ]
        latest_df = self._newest(_with_origin(updates_df)) if paths[2:] else updates_df
        return base_df.join(updates_df, join_condition, "left_anti").unionByName(
            latest_df
        )

    def written_since(self, number: int) -> DataFrame:
        """Return the latest row for each key upserted in version `number` or later."""
        versions = range(number, self.next_number())
        paths = [self.folder_of(v) for v in versions if not self._replaces(v)]
        df = self.scan(paths)
        return self._newest(_with_origin(df)) if paths[1:] else df

    def rows_for(self, keys_df: DataFrame, condition: Column) -> DataFrame:
        """Look up rows by some or all of the key columns, without merging the whole table.

        `condition` is applied before deduplication to narrow the scan. If it matches one version of
        a key's row, it must also match all later versions.
        """
        paths = self.current_folders()
        df = self.scan(paths[:1]).withColumn("_origin", F.lit(""))
        if paths[1:]:
            df = df.unionByName(_with_origin(self.scan(paths[1:])))
        return self._newest(
            df.where(condition).join(keys_df, keys_df.columns, "left_semi")
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, self.key, order=["_origin"]).drop("_origin")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and return the stored rows."""
    return Table(df.sparkSession, path, df.schema.toDDL()).replace(df)


def _with_origin(df: DataFrame) -> DataFrame:
    return df.withColumn("_origin", _write_name())


def _write_name() -> Column:
    return F.regexp_extract("_metadata.file_path", r".*/(\d{10})/", 1)
