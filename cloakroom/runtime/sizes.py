"""Input and cluster size estimates for choosing between query plans."""

from pyspark.sql import DataFrame, SparkSession

from cloakroom.runtime.workspace import materialize

# Default Parquet row group size, the smallest unit a scan can assign to a task.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def core_count(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def is_single_process(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if switched off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def estimated_bytes(df: DataFrame) -> int:
    """Return the size estimate that the optimizer uses to choose broadcast joins."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the plan's sources. Sources of unknown size count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)


def materialize_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame expected to be small, unless it already fits the broadcast limit.

    The optimizer estimates a filter or aggregate to be about as large as its input. An accurate
    size can avoid shuffling the large side of a join.
    """
    return df if fits_broadcast(df) else materialize(df)


def has_low_scan_parallelism(df: DataFrame) -> bool:
    """Return whether a table has too few files and row groups for its scan to use all cores."""
    is_small = estimated_bytes(df) <= _ROW_GROUP_BYTES
    return is_small and len(df.inputFiles()) < core_count(df.sparkSession)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before expensive work; leave large ones as is."""
    if has_low_scan_parallelism(df):
        return df.repartition(core_count(df.sparkSession))
    return df
