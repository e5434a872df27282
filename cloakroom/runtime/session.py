"""SparkSession setup tuned for these jobs. They also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from cloakroom.runtime.sizes import core_count, is_single_process

_STARTUP_CONF = {
    # Capturing the Python call site of every column costs more than processing a small micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every micro-batch reuses the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # The default of 4096 rows is 80 MB of full-size messages, far larger than the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # The plan description is regenerated after each stage, so full detail slows every batch.
    "spark.sql.ui.explainMode": "simple",
    # Listing a store's folders on the driver is faster than launching a listing job per batch.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, use the one set by `spark-submit`."""
    builder = SparkSession.builder.appName("cloakroom").config(
        map=_STARTUP_CONF | (conf or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, _DEFAULT_CONF)
    if is_single_process(spark):
        set_defaults(spark, {"spark.sql.shuffle.partitions": str(core_count(spark))})
    return spark


def set_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys not already set on the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys
