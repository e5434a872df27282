"""Deduplication to the latest or earliest row per key.

These use aggregates rather than windows, so each task reduces a hot key to one row before the
shuffle, and exact duplicates need no separate pass.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.schemas import RECORD_ORDER


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = RECORD_ORDER,
    if_any: Column | None = None,
) -> DataFrame:
    """Return the latest row for each key, preserving all columns and null values.

    If `if_any` is given, keep only keys with at least one row that satisfies it.
    """
    return _select_row_per_key(df, keys, order, F.max, if_any)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = RECORD_ORDER
) -> DataFrame:
    """Return the earliest row for each key, preserving all columns and null values."""
    return _select_row_per_key(df, keys, order, F.min)


def current_colors(records: DataFrame) -> DataFrame:
    """Return the public columns (`uuid`, `favorite_color`) of each patient's latest record."""
    projected = records.select("uuid", *RECORD_ORDER, "favorite_color")
    return latest_per_key(projected, ["uuid"]).drop(*RECORD_ORDER)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column], Column],
    if_any: Column | None = None,
) -> DataFrame:
    value_columns = [column for column in df.columns if column not in (*keys, *order)]
    row = agg_func(F.struct(*order, *value_columns)).alias("_row")
    if if_any is None:
        aggregated = df.groupBy(*keys).agg(row)
    else:
        aggregated = (
            df.groupBy(*keys).agg(row, F.bool_or(if_any).alias("_kept")).where("_kept")
        )
    return aggregated.select(*keys, "_row.*").select(*df.columns)
