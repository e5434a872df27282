"""Daily patient population metrics.

Records are first reduced to one row per patient per day, so window sizes are bounded by the number
of days rather than by record volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloakroom.operators.latest import latest_per_key
from cloakroom.runtime.workspace import create_temp_folder
from cloakroom.schemas import RECORD_ORDER
from cloakroom.sources.inputs import read_table
from cloakroom.sources.tables import write_table

# 2^16 registers: at most 32 KB per day, with a standard error of 0.4%.
_SKETCH_BITS = 16


def _ingest_date() -> Column:
    return F.col("ingest_ts").cast("date").alias("ingest_date")


def daily_color_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by their colour at the end of each day.

    Uses a running sum of colour changes to avoid computing a snapshot per day.
    """
    master = read_table(spark, data_dir, "master_records")
    daily_latest = latest_per_key(
        master.select("uuid", _ingest_date(), *RECORD_ORDER, "favorite_color"),
        ["uuid", "ingest_date"],
    )
    color_periods = daily_latest.withColumn(
        "given_up",
        F.lead("ingest_date").over(Window.partitionBy("uuid").orderBy("ingest_date")),
    )
    deltas = F.stack(F.lit(2), "ingest_date", F.lit(1), "given_up", F.lit(-1))
    net_changes = (
        color_periods.select("favorite_color", deltas.alias("day", "change"))
        .where(F.col("day").isNotNull())
        .groupBy("favorite_color", "day")
        .agg(F.sum("change").alias("change"))
    )
    window = Window.partitionBy("favorite_color").orderBy("day")
    running_totals = net_changes.withColumns(
        {
            "n_patients": F.sum("change").over(window),
            "until": F.lead("day").over(window) - 1,
        }
    )
    last_day = master.select(F.max("ingest_ts").cast("date")).scalar()
    return (
        running_totals.where(F.col("n_patients") > 0)
        .withColumn("until", F.coalesce("until", last_day))
        .withColumn(
            "days_on", F.explode(F.sequence(F.lit(0), F.datediff("until", "day")))
        )
        .select(
            F.date_add("day", "days_on").alias("census_date"),
            "favorite_color",
            "n_patients",
        )
    )


def daily_new_and_returning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning patients per day.

    Late-arriving records count towards their ingest date. `n_total` is the cumulative population.
    """
    daily_activity = (
        read_table(spark, data_dir, "master_records")
        .groupBy("uuid", _ingest_date())
        .agg(F.count_distinct("msg_id").alias("n_records"))
        .withColumn("first_date", F.min("ingest_date").over(Window.partitionBy("uuid")))
    )
    is_new = F.col("ingest_date") == F.col("first_date")
    daily_counts = daily_activity.groupBy("ingest_date").agg(
        F.sum("n_records").alias("n_records"),
        F.count("*").alias("n_patients"),
        F.count_if(is_new).alias("n_new"),
        F.count_if(~is_new).alias("n_returning"),
    )
    # An unpartitioned window is safe here because there is only one row per day.
    return daily_counts.withColumn(
        "n_total", F.sum("n_new").over(Window.orderBy("ingest_date"))
    )


def daily_patient_sketches(master: DataFrame) -> DataFrame:
    """Return the record count and a HyperLogLog sketch of patient IDs for each day."""
    sketch = F.hll_sketch_agg("patient", _SKETCH_BITS)
    return (
        master.select(_ingest_date(), "msg_id", F.xxhash64("uuid").alias("patient"))
        .distinct()
        .groupBy("ingest_date")
        .agg(F.count("*").alias("n_records"), sketch.alias("sketch"))
    )


def approx_distinct_patients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct patients per day and trailing week.

    Distinct counts are not additive across days, but sketches can be merged for any period
    without rescanning the records.
    """
    sketches = write_table(
        daily_patient_sketches(read_table(spark, data_dir, "master_records")),
        output_dir or create_temp_folder(spark, "sketches"),
    )
    is_same_day = F.col("days_ahead") == 0
    return (
        sketches.withColumn("days_ahead", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("ingest_date", "days_ahead").alias("ingest_date"))
        .agg(
            F.max(F.when(is_same_day, F.col("n_records"))).alias("n_records"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "patients_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients_week"),
        )
        .where(F.col("n_records").isNotNull())
    )
