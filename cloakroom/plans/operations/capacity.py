"""Model batch duration as a function of batch size for capacity planning."""

from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.times import instant
from cloakroom.plans.operations.batches import last_attempts
from cloakroom.runtime.workspace import materialize
from cloakroom.sources.inputs import read_table

# Size buckets grow by 10% each, so fewer than 500 of them cover all 64-bit sizes.
_SIZE_CLASS_RATIO = 1.1

_IRLS_ITERATIONS = 100


@dataclass(frozen=True)
class DurationModel:
    """Linear duration model with a non-negative per-batch overhead and per-record cost."""

    overhead_seconds: float
    seconds_per_record: float

    def predict(self, n_records: Column) -> Column:
        return self.overhead_seconds + self.seconds_per_record * n_records


def fit_duration(batches: DataFrame) -> DurationModel:
    """Fit a linear regression of `seconds` on `n_records` that is robust to stalled batches.

    Spark aggregates the batches to medians per size bucket. A least absolute deviations line is
    then fitted to these few points on the driver, weighted by batch count.
    """
    size_bucket = F.floor(F.log(_SIZE_CLASS_RATIO, F.col("n_records") + 1))
    medians = [F.percentile_approx(column, 0.5) for column in ("n_records", "seconds")]
    buckets = batches.groupBy(size_bucket).agg(*medians, F.count("*")).collect()
    if not buckets:
        return DurationModel(0.0, 0.0)
    _, size, seconds, n_batches = np.array(sorted(buckets), dtype=float).T
    weights = n_batches
    for _ in range(_IRLS_ITERATIONS):
        mean_size, mean_seconds = np.average([size, seconds], axis=1, weights=weights)
        sum_squares = weights @ (size - mean_size) ** 2
        slope = (
            max(weights @ ((size - mean_size) * seconds) / sum_squares, 0)
            if len(size) > 1
            else 0
        )
        overhead = max(mean_seconds - slope * mean_size, 0)
        weights = n_batches / np.maximum(
            np.abs(seconds - overhead - slope * size), 1e-6
        )
    return DurationModel(float(overhead), float(slope))


def finished_batches(batch_log: DataFrame, master: DataFrame) -> DataFrame:
    """Return the batches whose last attempt finished.

    The columns are `batch_id`, `start_ts`, `n_records` and `seconds`.
    """
    batch_sizes = master.groupBy("batch_id").agg(
        F.count_distinct("msg_id").alias("n_records")
    )
    return (
        last_attempts(batch_log)
        .where(F.col("seconds").isNotNull())
        .join(batch_sizes, "batch_id", "left")
        .select(
            "batch_id",
            "start_ts",
            F.zeroifnull("n_records").alias("n_records"),
            "seconds",
        )
    )


def learn_batch_duration(
    spark: SparkSession, data_dir: str, test_from: datetime = datetime(2024, 1, 22)
) -> DataFrame:
    """Train on the batches before `test_from` and predict durations for all finished batches."""
    split = F.when(F.col("start_ts") < instant(test_from), "train").otherwise("test")
    batches = materialize(
        finished_batches(
            read_table(spark, data_dir, "batch_log"),
            read_table(spark, data_dir, "master_records"),
        ).select("batch_id", "n_records", "seconds", split.alias("batch_role"))
    )
    model = fit_duration(batches.where(F.col("batch_role") == "train"))
    return batches.withColumn("predicted_seconds", model.predict(F.col("n_records")))
