from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cloakroom.runtime.files import OwnedFolder
from cloakroom.sources.stores import Stores
from cloakroom.sources.tables import WriteConflictError, KeyedTable, Table
from tests.support import (
    get_parquet_mtimes,
    create_df,
    collect_as_map,
    collect_row_counts,
)

SCHEMA = "key string, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA)


def test_write_is_visible_only_after_commit(table, rows):
    pending_write = table.prepare(rows(("a", 1)))
    assert table.read().isEmpty()
    assert not table.is_written()
    pending_write.commit()
    assert collect_as_map(table.read()) == {"a": 1}


def test_random_ids_are_compressed_on_disk(spark, table):
    n_rows, id_length = 20_000, 32
    table.append(spark.range(n_rows).selectExpr("md5(string(id)) AS key", "0 AS value"))
    assert (
        sum(path.stat().st_size for path in get_parquet_mtimes(table.path))
        < 0.7 * n_rows * id_length
    )


def test_failed_write_leaves_table_unchanged(table, rows):
    table.append(rows(("a", 1)))
    failing_df = table.read().withColumn(
        "value", F.raise_error("disk full").cast("int")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing_df)
    with table.prepare(rows(("never committed", 3))):
        assert len(get_parquet_mtimes(table.path)) == 2
    assert len(get_parquet_mtimes(table.path)) == 1
    table.append(rows(("b", 2)))
    assert collect_as_map(table.read()) == {"a": 1, "b": 2}


def test_read_snapshot_is_isolated_from_later_writes(table, rows):
    table.append(rows(("a", 1)))
    snapshot_df = table.read()
    table.append(rows(("b", 2)))
    table.replace(table.read().withColumn("value", -F.col("value")))
    assert collect_as_map(snapshot_df) == {"a": 1}
    assert collect_as_map(table.read()) == {"a": -1, "b": -2}


def test_commit_raises_conflict_after_concurrent_write(spark, table, rows):
    pending_write = table.prepare(rows(("a", 1)), replaces=True)
    Table(spark, table.path, SCHEMA).append(rows(("b", 2)))
    with pytest.raises(WriteConflictError):
        pending_write.commit()
    assert collect_as_map(table.read()) == {"b": 2}


def test_append_with_stale_version_raises_conflict(spark, table, rows):
    version = table.next_number()
    Table(spark, table.path, SCHEMA).append(rows(("a", 1)))
    with pytest.raises(WriteConflictError):
        table.append(rows(("a", 2)), number=version)
    assert collect_as_map(table.read()) == {"a": 1}


@pytest.mark.parametrize("is_mounted", [False, True])
def test_folder_move_fails_if_destination_exists(spark, tmp_path, is_mounted):
    mount_config_key = "fs.viewfs.mounttable.claims.link./in"
    spark._jsc.hadoopConfiguration().set(mount_config_key, tmp_path.as_uri())
    root = "viewfs://claims/in" if is_mounted else str(tmp_path)
    first = OwnedFolder(spark, root, "first")
    second = OwnedFolder(spark, root, "second")
    first.write_text("owner", "first")
    second.write_text("owner", "second")
    assert (first.move_to(f"{root}/taken"), second.move_to(f"{root}/taken")) == (
        True,
        False,
    )
    assert (first.names(), first.read_text("owner")) == (["owner"], "first")


def test_read_snapshot_stays_valid_after_appends_and_compaction(table, rows):
    table.append(rows(("a", 1)))
    snapshot_df = table.read()
    initial_mtimes = get_parquet_mtimes(table.path)
    batch_df = rows(("b", 2))
    for batch_id in range(60):
        table.append(batch_df, note=f"batch {batch_id}")
    table.compact()
    assert collect_as_map(snapshot_df) == {"a": 1}
    assert get_parquet_mtimes(table.path).items() > initial_mtimes.items()
    assert collect_row_counts(table.read()) == Counter({("a", 1): 1, ("b", 2): 60})
    assert (len(table.current_folders()), table.last_note()) == (1, "batch 59")


def test_compaction_preserves_concurrent_upserts(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    expected = {}

    def upsert_and_verify(changes):
        table.upsert(rows(*changes.items()))
        expected.update(changes)
        assert collect_as_map(table.read()) == expected
        assert collect_as_map(
            table.rows_for(rows(("a", 0)).drop("value"), F.lit(True))
        ) == {"a": expected["a"]}

    upsert_and_verify({"a": 1, "b": 1, "c": 1})
    upsert_and_verify({"b": 2, None: 2})
    with table.prepare_rewrite(table.read(), table.next_number()) as compaction:
        upsert_and_verify({"a": 3, None: 3})
        compaction.commit()
    upsert_and_verify({None: None, "d": 4})
    assert len(table.current_folders()) == 3

    table.compact()
    [folder] = table.current_folders()
    assert collect_as_map(spark.read.parquet(folder)) == expected


def test_written_since_returns_rows_upserted_after_version(spark, tmp_path, rows):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(rows(("a", 1), ("b", 1)))
    table.upsert(rows(("b", 2), ("c", 2)))
    with table.prepare_rewrite(table.read(), table.next_number()) as compaction:
        table.upsert(rows(("c", 3)))
        compaction.commit()
    changes = [collect_as_map(table.written_since(version)) for version in (1, 2, 3)]
    assert changes == [{"b": 2, "c": 3}, {"c": 3}, {}]


def test_compaction_does_not_restore_concurrently_deleted_rows(table, rows):
    table.append(rows(("a", 1), ("b", 2)))
    with table.prepare_rewrite(table.read(), table.next_number()) as compaction:
        table.delete(rows(("a", 1)))
        with pytest.raises(WriteConflictError):
            compaction.commit()
    assert collect_as_map(table.read()) == {"b": 2}


def test_purge_removes_only_folders_from_current_run(spark, table, rows):
    Table(spark, table.path, SCHEMA).append(rows(("from an earlier run", 1)))
    table.append(rows(("from this run", 2)))
    previous_run_folder, current_run_folder = table.current_folders()
    table.replace(rows(("new", 3)))
    assert table.purge() == [previous_run_folder]
    assert Path(previous_run_folder).exists()
    assert not Path(current_run_folder).exists()


def test_rejects_public_store_nested_in_private_folder(spark, tmp_path):
    with pytest.raises(ValueError, match="must not contain each other"):
        Stores.open(spark, str(tmp_path), str(tmp_path / "public"))
