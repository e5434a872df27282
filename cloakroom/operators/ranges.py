"""Range predicates for data skipping that stay selective when a batch contains outliers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Ranges = list[tuple[int, int]]

# Limits the rows collected to the driver and the size of the predicate pushed down to each scan.
_MAX_RANGES = 512


def covering_ranges(df: DataFrame, value: Column, width: int) -> Ranges:
    """Return (min, max) per non-empty bucket, increasing `width` if there are too many."""
    while True:
        buckets = df.groupBy(F.floor(value / width)).agg(F.min(value), F.max(value))
        if len(bounds := buckets.take(_MAX_RANGES + 1)) <= _MAX_RANGES:
            return [(low, high) for _, low, high in bounds]
        width *= 16


def overlaps_ranges(
    ranges: Ranges, low_col: str, high_col: str, margin: int = 0
) -> Column:
    """Return a predicate for whether [`low_col`, `high_col`] is within `margin` of any range."""

    def build_predicate(subset: Ranges) -> str:
        if len(subset) > 1:
            return (
                f"({build_predicate(subset[::2])} OR {build_predicate(subset[1::2])})"
            )
        [(start, end)] = subset
        return f"{high_col} >= {start - margin}L AND {low_col} <= {end + margin}L"

    return F.expr(build_predicate(ranges) if ranges else "false")
