"""Model the daily and weekly seasonality of ingest metrics and flag anomalous hours.

Records are aggregated to one value per hour and metric. After that, group sizes are bounded by the
time span: under 9,000 rows per metric per year of operation.

A score is an hour's deviation from its expected value, divided by the noise scale. The scale is at
least the sampling noise for that sample size, and larger if the metric is overdispersed.
"""

import math
from functools import reduce
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloakroom.functions.times import (
    MICROS_PER_SECOND,
    timestamp_to_seconds,
    seconds_to_timestamp,
)
from cloakroom.plans.operations.batches import last_attempts
from cloakroom.plans.operations.latency import record_delays
from cloakroom.runtime.workspace import materialize
from cloakroom.sources.inputs import read_table

_NORMAL = NormalDist()
_HOUR_SECONDS = 3600
_WEEK_HOURS = 7 * 24

# Longer gaps are not weekly seasonality, so they are excluded from training.
_LONGEST_PAUSE_HOURS = 72

# Noise floor: 5% variation is considered normal regardless of sample size.
_MIN_VARIATION = 0.05

# Counts are right-skewed, so their dispersion is estimated from an upper quantile.
_DISPERSION_QUANTILE = 0.85

# These metrics are tested one-sided: only high values are anomalous.
_DURATIONS = ["delay_seconds", "batch_seconds"]


def hourly_metrics(master: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Return the `observed` value and sample size `n` for each `hour` index and `metric`.

    The metrics are `records`, their median `delay_seconds`, the `new_patient_share` of the hour's
    patients, and the maximum `batch_seconds`.
    """

    def epoch_hour(ts_column: str) -> Column:
        return F.floor(timestamp_to_seconds(F.col(ts_column)) / _HOUR_SECONDS).alias(
            "hour"
        )

    def aggregate_by_hour(df: DataFrame, hour: Column, **metrics: Column) -> DataFrame:
        aggregates = [
            value.cast("double").alias(metric) for metric, value in metrics.items()
        ]
        hourly = df.groupBy(hour).agg(F.count("*").alias("n"), *aggregates)
        return hourly.unpivot(["hour", "n"], list(metrics), "metric", "observed")

    traffic = aggregate_by_hour(
        record_delays(master),
        epoch_hour("ingest_ts"),
        records=F.count("*"),
        delay_seconds=F.percentile_approx("delay_us", 0.5) / MICROS_PER_SECOND,
    )
    is_first = F.col("hour") == F.min("hour").over(Window.partitionBy("uuid"))
    visits = (
        master.select("uuid", epoch_hour("ingest_ts"))
        .distinct()
        .withColumn("first", is_first)
    )
    new_patients = aggregate_by_hour(
        visits, F.col("hour"), new_patient_share=F.avg(F.col("first").cast("int"))
    )
    finished = last_attempts(batch_log).where(F.col("seconds").isNotNull())
    batches = aggregate_by_hour(
        finished, epoch_hour("start_ts"), batch_seconds=F.max("seconds")
    )
    return traffic.unionByName(new_patients).unionByName(batches)


def score_hours(metrics: DataFrame, threshold: float) -> DataFrame:
    """Add the `expected` value, a z-`score`, and an `is_anomaly` flag based on the threshold.

    Every hour between the first and last record gets a `records` row, even if it is empty. Each
    gap of consecutive empty hours is also scored as a whole, as `silent_hours` at its first hour.
    """
    hour = F.col("hour")
    is_volume = F.col("metric") == "records"
    volumes = _with_expected_volume(_fill_missing_hours(metrics.where(is_volume)))
    scored_dfs = [
        _score_volumes(volumes),
        _score_gaps(volumes),
        _score_shares_and_durations(metrics.where(~is_volume)),
    ]
    columns = ["metric", "observed", "expected", "score"]
    severity = F.when(F.col("metric").isin(_DURATIONS), F.col("score")).otherwise(
        F.abs("score")
    )
    return reduce(
        DataFrame.union, [df.select(hour, *columns) for df in scored_dfs]
    ).select(
        seconds_to_timestamp(hour * _HOUR_SECONDS).alias("hour_start"),
        *columns,
        (severity > threshold).alias("is_anomaly"),
    )


def _fill_missing_hours(volumes: DataFrame) -> DataFrame:
    """Zero-fill missing hours in one-day chunks, setting `silence` to the gap's first hour."""
    hour = F.col("hour")
    gap_start = F.col("silence")
    gap_end = F.col("last_hour")
    next_hour = F.lead(hour).over(Window.partitionBy("metric").orderBy(hour))
    empty_hours = (
        volumes.select((hour + 1).alias("silence"), (next_hour - 1).alias("last_hour"))
        .where(gap_start <= gap_end)
        .withColumn("hour", F.explode(F.sequence(gap_start, gap_end, F.lit(24))))
        .select(
            F.explode(F.sequence(hour, F.least(hour + 23, gap_end))).alias("hour"),
            F.lit(0.0).alias("observed"),
            (gap_end - gap_start < _LONGEST_PAUSE_HOURS).alias("teaches"),
            gap_start,
        )
    )
    active_hours = volumes.select(hour, "observed", F.lit(True).alias("teaches"))
    return active_hours.unionByName(empty_hours, allowMissingColumns=True)


def _with_expected_volume(volumes: DataFrame) -> DataFrame:
    """Add the `expected` count: the product of an hour-of-day profile, weekday factor and trend.

    The profile is a winsorized mean, which can be positive even if most hours are empty. The other
    two are medians over whole days. This makes the baseline robust to incidents.
    """
    observed = F.col("observed")
    day = F.floor(F.col("hour") / 24)
    hours = volumes.withColumns(
        {"time_of_day": F.col("hour") % 24, "day": day, "weekday": day % 7}
    )
    time_of_day_window = Window.partitionBy("time_of_day")
    bounds = F.percentile_approx(observed, [0.2, 0.8]).over(time_of_day_window)
    baseline = (
        hours.where("teaches")
        .withColumn("tamed", F.least(F.greatest(observed, bounds[0]), bounds[1]))
        .withColumn("profile", F.avg("tamed").over(time_of_day_window))
    )
    trend_window = Window.partitionBy(F.lit("all")).orderBy("day").rowsBetween(-7, 7)
    days = (
        baseline.groupBy("day", "weekday")
        .agg(F.try_divide(F.sum(observed), F.sum("profile")).alias("level"))
        .withColumn("factor", F.median("level").over(Window.partitionBy("weekday")))
        .withColumn(
            "trend",
            F.percentile(F.try_divide("level", "factor"), 0.5).over(trend_window),
        )
    )
    return materialize(
        hours.join(
            baseline.select("time_of_day", "profile").distinct(), "time_of_day", "left"
        )
        .join(days.select("weekday", "factor").distinct(), "weekday", "left")
        .join(days.select("day", "trend"), "day", "left")
        .fillna({"profile": 0.0, "factor": 1.0, "trend": 1.0})
        .withColumn("expected", F.col("profile") * F.col("factor") * F.col("trend"))
    )


def _score_volumes(volumes: DataFrame) -> DataFrame:
    """Score hourly counts against sampling noise and the noise floor, scaled by the dispersion."""

    def stabilize_variance(column: str) -> Column:
        return (
            2 * F.asinh(_MIN_VARIATION * F.sqrt(F.col(column) + 3 / 8)) / _MIN_VARIATION
        )

    deviation = stabilize_variance("observed") - stabilize_variance("expected")
    dispersion = F.percentile_approx(deviation, _DISPERSION_QUANTILE) / _NORMAL.inv_cdf(
        _DISPERSION_QUANTILE
    )
    scale = (
        volumes.where(F.col("observed") > 0)
        .agg(F.greatest(dispersion, F.lit(1.0)))
        .scalar()
    )
    return volumes.withColumns({"metric": F.lit("records"), "score": deviation / scale})


def _score_gaps(volumes: DataFrame) -> DataFrame:
    """Score each gap assuming Poisson bursts, at a rate implied by the share of empty hours."""
    is_empty = F.col("observed") == 0
    bursts_per_hour = -F.log((F.count_if(is_empty) + 0.5) / (F.count("*") + 1))
    bursts_per_record = (
        volumes.where("teaches").agg(bursts_per_hour / F.avg("observed")).scalar()
    )
    # P(no burst) = exp(-missed_bursts). Approximate the z-score with that normal tail probability.
    missed_bursts = F.col("missed_records") * bursts_per_record
    z_squared = F.when(
        missed_bursts > 2, 2 * missed_bursts - F.log(4 * math.pi * missed_bursts)
    ).otherwise(0.0)
    return (
        volumes.where(is_empty)
        .groupBy(F.col("silence").alias("hour"))
        .agg(F.count("*").alias("observed"), F.sum("expected").alias("missed_records"))
        .withColumns(
            {
                "metric": F.lit("silent_hours"),
                "expected": F.lit(0.0),
                "score": F.sqrt(z_squared),
            }
        )
    )


def _score_shares_and_durations(metrics: DataFrame) -> DataFrame:
    """Score shares and durations against a rolling trend and hour-of-day and weekday effects.

    Each component is a median of the residuals from the previous one. For durations the hour-of-day
    effect uses the lower quartile, so a stall that recurs on most nights is still flagged.
    """
    hour = F.col("hour")
    metric = F.col("metric")
    observed = F.col("observed")
    is_duration = metric.isin(_DURATIONS)
    offset_seconds = 0.1
    log_observed = F.log(F.greatest(observed, F.lit(0)) + offset_seconds)
    level = F.when(is_duration, log_observed).otherwise(observed)

    metric_window = Window.partitionBy(metric)
    time_of_day_window = Window.partitionBy(metric, hour % 24)
    residual = F.col("residual")
    median = F.percentile_approx(residual, 0.5)
    quartile = F.percentile_approx(residual, 0.25)
    effects = [
        median.over(
            metric_window.orderBy(hour).rowsBetween(-_WEEK_HOURS // 2, _WEEK_HOURS // 2)
        ),
        F.when(is_duration, quartile.over(time_of_day_window)).otherwise(
            median.over(time_of_day_window)
        ),
        median.over(Window.partitionBy(metric, F.floor(hour / 24) % 7)),
    ]
    scored = metrics.withColumn("residual", level)
    for effect in effects:
        scored = scored.withColumn("residual", residual - effect)

    # The variance of a share or median falls with sample size. The longest batch is one sample.
    sampling_variance = F.when(metric == "batch_seconds", 0.25**2).otherwise(
        0.5**2 / F.col("n")
    )
    deviation = residual / F.sqrt(sampling_variance + _MIN_VARIATION**2)
    dispersion = F.percentile_approx(F.abs(deviation), 0.5).over(
        metric_window
    ) / _NORMAL.inv_cdf(0.75)
    baseline = level - residual
    expected = F.when(is_duration, F.exp(baseline) - offset_seconds).otherwise(
        F.least(baseline, F.lit(1))
    )
    return scored.withColumns(
        {
            "expected": F.greatest(expected, F.lit(0.0)),
            "score": deviation / F.greatest(dispersion, F.lit(1.0)),
        }
    )


def learn_ingest_anomalies(
    spark: SparkSession, data_dir: str, threshold: float = 3.5
) -> DataFrame:
    """Score each hour's volume, delay, new-patient share and batch duration against a baseline.

    Low-volume hours are included but need a larger deviation to be flagged. Gaps are scored both
    per hour and as a whole, so outages are detected even when most hours are normally empty.
    """
    metrics = hourly_metrics(
        read_table(spark, data_dir, "master_records"),
        read_table(spark, data_dir, "batch_log"),
    )
    return score_hours(materialize(metrics), threshold)
