"""Helpers for shared temporary folders, materialization, caching and concurrent actions."""

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cloakroom.runtime.files import OwnedFolder

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_block_cleanup: ContextVar[ExitStack | None] = ContextVar("block_cleanup", default=None)


def shared_root(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a session that runs on one machine may leave it unset and get a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(_SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cloakroom-"))
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty shared folder that is deleted by the time the application exits.

    Temporary folders can contain names and birth dates, so they must be cleaned up.
    """
    folder = OwnedFolder(spark, shared_root(spark), f"cloakroom-{purpose}-")
    if (cleanup := _block_cleanup.get()) is None:
        folder.remove_on_exit()
    else:
        cleanup.callback(folder.remove)
    return folder.path


@contextmanager
def short_lived_folders() -> Iterator[None]:
    """Delete this context's temporary folders on exit, so streaming jobs don't accumulate them."""
    with ExitStack() as cleanup:
        cleanup.callback(_block_cleanup.reset, _block_cleanup.set(cleanup))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared temporary storage as Parquet and read it back.

    This truncates the lineage, survives executor loss and gives the optimizer an accurate size.
    """
    spark = rows.sparkSession
    path = create_temp_folder(spark, "stage")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def side_by_side(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results. Exceptions propagate."""
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
