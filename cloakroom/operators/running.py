"""Per-key running aggregates that stay parallel under heavy key skew.

A plain window sorts all rows of a key in one task. Here a hot key is split into slices of roughly
equal size, with boundaries taken from a fixed-size sample. The window runs within each slice, and
the result is combined with the aggregates of the other slices. Other keys stay in one slice.

Row numbers, `lag`, `lead` and as-of joins can all be expressed this way: as a sum, maximum or
minimum over the rows before or after the current one.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.runtime.sizes import shuffle_partitions

MIN_SLICE_ROWS = 5_000

# Limits the size of both broadcasts below: the slice boundaries and the per-slice aggregates.
_MAX_SLICES = 16_384

_SLICES_PER_TASK = 16
_SAMPLED_ROWS_PER_SLICE = 32


@dataclass(frozen=True)
class RunningAggregate:
    """The sum, maximum or minimum of a value over a key's rows before or after the current one.

    Nulls are ignored. With no values, the sum is 0 and the maximum and minimum are null.
    """

    kind: Literal["sum", "max", "min"]
    value: Column
    over: Literal["before", "after"]

    def aggregate(self, value: Column) -> Column:
        return {"sum": F.sum, "max": F.max, "min": F.min}[self.kind](value)

    def along(self, value: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        # Unbounded-following frames take quadratic time in Spark, so reverse the sort instead.
        direction = F.asc if self.over == "before" else F.desc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        result = self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(result) if self.kind == "sum" else result

    def combine(self, current_slice: Column, other_slices: Column) -> Column:
        if self.kind == "sum":
            return current_slice + F.zeroifnull(other_slices)
        return {"max": F.greatest, "min": F.least}[self.kind](
            current_slice, other_slices
        )


def rows_before() -> RunningAggregate:
    return RunningAggregate("sum", F.lit(1), "before")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, RunningAggregate],
    min_slice_rows: int = MIN_SLICE_ROWS,
    has_copies: bool = True,
) -> DataFrame:
    """The distinct rows, each with the named totals.

    `order` must tell a key's distinct rows apart and hold no nulls; keys may be null. The input is
    counted, sampled, and read once more if a key is hot, so pass a table scan or materialized rows.
    It is shuffled once, and repeated rows are dropped where they meet unless `has_copies` is false.
    Only if the copies of one row would overfill a slice are they dropped in a shuffle before that.
    """
    n_rows = df.count()
    n_tasks = shuffle_partitions(df.sparkSession)
    n_slices = min(
        math.ceil(n_rows / min_slice_rows), _SLICES_PER_TASK * n_tasks, _MAX_SLICES
    )
    bounds = (
        _compute_slice_boundaries(df, keys, order, math.ceil(n_rows / n_slices))
        if n_slices > 1
        else None
    )
    if bounds is None:
        distinct_rows = df.repartition(*keys).distinct() if has_copies else df
        return distinct_rows.withColumns(
            {
                name: agg.along(agg.value, keys, order)
                for name, agg in aggregates.items()
            }
        )

    needs_early_dedup = has_copies and _has_duplicate_boundaries(bounds)
    sliced = _with_slice(
        df.distinct() if needs_early_dedup else df, bounds, keys, order, n_slices
    )
    if has_copies and not needs_early_dedup:
        sliced = sliced.repartition(*keys, "_slice").distinct()
    other_slices = _aggregate_other_slices(sliced, aggregates)
    result_columns = [
        agg.combine(agg.along(agg.value, [*keys, "_slice"], order), F.col(name)).alias(
            name
        )
        for name, agg in aggregates.items()
    ]
    joined = sliced.join(F.broadcast(other_slices), ["_key", "_slice"], "left")
    return joined.select(*df.columns, *result_columns)


def _compute_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], slice_rows: int
) -> DataFrame | None:
    """Return the sorted slice boundaries for each hot key, or None if no key is hot.

    Boundaries are collected once so that downstream plans do not resample the input. Duplicate
    rows are counted, so a sort position that spans more than one slice yields repeated boundaries.
    """
    stride = min(_SAMPLED_ROWS_PER_SLICE, slice_rows)
    positions = df.select(
        F.struct(*keys).alias("_key"), F.struct(*order).alias("position")
    )
    sample = positions.sample(stride / slice_rows, seed=0)
    rank = F.row_number().over(Window.partitionBy("_key").orderBy("position"))
    bounds = (
        sample.withColumn("rank", rank)
        .where(F.col("rank") % stride == 0)
        .groupBy("_key")
        .agg(F.sort_array(F.collect_list("position")).alias("_cuts"))
    )
    collected = bounds.toArrow()
    return (
        df.sparkSession.createDataFrame(collected, bounds.schema)
        if len(collected)
        else None
    )


def _has_duplicate_boundaries(bounds: DataFrame) -> bool:
    duplicates = F.filter("_cuts", lambda bound, i: bound == F.get("_cuts", i + 1))
    return not bounds.where(F.size(duplicates) > 0).isEmpty()


def _with_slice(
    df: DataFrame,
    bounds: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    n_slices: int,
) -> DataFrame:
    """Add `_slice`, the number of the key's boundaries at or before the row, by binary search."""
    sliced = df.withColumns({"_key": F.struct(*keys), "_slice": F.lit(0)})
    sliced = sliced.join(F.broadcast(bounds), "_key", "left")
    for bit in reversed(range(n_slices.bit_length())):
        candidate = F.col("_slice") + 2**bit
        can_advance = F.get("_cuts", candidate - 1) <= F.struct(*order)
        sliced = sliced.withColumn(
            "_slice", F.when(can_advance, candidate).otherwise(F.col("_slice"))
        )
    return sliced.withColumn("_is_hot", F.col("_cuts").isNotNull()).drop("_cuts")


def _aggregate_other_slices(
    sliced: DataFrame, aggregates: dict[str, RunningAggregate]
) -> DataFrame:
    per_slice = (
        sliced.where("_is_hot")
        .groupBy("_key", "_slice")
        .agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
    )
    return per_slice.withColumns(
        {
            name: agg.along(F.col(name), ["_key"], ["_slice"])
            for name, agg in aggregates.items()
        }
    )
