"""Helpers to read corpus tables, materialize intermediate results and preserve input columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.llm.support.words import CHUNK_BYTES
from cloakroom.runtime.session import set_defaults
from cloakroom.runtime.sizes import core_count, input_bytes, repartition_if_small
from cloakroom.runtime.workspace import create_temp_folder, short_lived_folders

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A row can be several megabytes, so use small row groups and check their size from the first row.
WIDE_ROW_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 1024 * 1024),
    "parquet.page.size.row.check.min": "1",
}

_MIN_TASK_BYTES = 1024 * 1024
_MIN_TASKS_PER_CORE = 3


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read `doc_id`, `text` and the given columns from the documents table."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return repartition_documents(documents.select("doc_id", "text", *columns))


def repartition_documents(documents: DataFrame) -> DataFrame:
    """Distribute documents across all cores, and limit the Arrow batch size unless already set."""
    arrow_conf = {"spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES)}
    set_defaults(documents.sparkSession, arrow_conf)
    return repartition_if_small(documents)


def coalesce_small_input(rows: DataFrame, min_tasks: int = 1) -> DataFrame:
    """Coalesce to one partition per megabyte of input, but not below `min_tasks` partitions.

    Large inputs are unaffected. For small inputs, this avoids one task and one file per shuffle
    partition on a large cluster.
    """
    return rows.coalesce(
        min(max(input_bytes(rows) // _MIN_TASK_BYTES, min_tasks), 2**31 - 1)
    )


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write rows to shared storage and read them back, so that the result survives executor loss.

    Upstream shuffle files are cleaned up immediately, since they are no longer needed.
    """
    spark = rows.sparkSession
    folder = folder or create_temp_folder(spark, "corpus")
    rows = coalesce_small_input(rows, _MIN_TASKS_PER_CORE * core_count(spark))
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        rows.write.options(**WIDE_ROW_OPTIONS).mode("append").parquet(folder)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `step` and delete the intermediate tables it created."""
    folder = create_temp_folder(spark, "corpus")
    with short_lived_folders():
        return stored(step(), folder)


def select_with_original_row(rows: DataFrame, *columns: str | Column) -> DataFrame:
    """Select `columns` plus the original row, nested in a `carried` struct to avoid name clashes."""
    return rows.select(F.struct("*").alias("carried"), *columns)


def restored(rows: DataFrame, *output_columns: str) -> DataFrame:
    """Unpack the `carried` struct and add `output_columns`, replacing columns of the same name."""
    remaining = {name.lower(): F.col(name) for name in output_columns}
    columns = [
        remaining.pop(name.lower(), F.col("carried")[name].alias(name))
        for name in rows.schema["carried"].dataType.names
    ]
    return rows.select(*columns, *remaining.values())


def with_non_inlined_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns without letting the optimizer inline them in later filters or lambdas."""
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(values)))


def fingerprint(value: Column) -> Column:
    """Return the SHA-256 digest of a value cast to string, treating null as the empty string."""
    return F.unhex(F.sha2(F.coalesce(value.cast("string"), F.lit("")), 256))
