"""Hot key detection and skew-aware joins."""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.runtime.sizes import core_count, fits_broadcast, shuffle_partitions
from cloakroom.runtime.workspace import materialize

# Bounds on the counters per sketch. At the minimum, an estimated share is off by at most 0.022%.
_MIN_COUNTERS, _MAX_COUNTERS = 10_000, 1_000_000

# Pre-aggregate sketches into this many groups so that no task receives one from every input file.
_MERGE_GROUPS = 256

# Salt buckets per task's worth of hot key rows. Small buckets let hash partitioning balance load.
_SALTS_PER_TASK = 16


def frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return `value`, `approx_rows` and `share` for values in at least `min_share` of the rows.

    Runs in a single pass and shuffles only fixed-size sketches, regardless of cardinality.
    """
    n_counters = F.lit(
        min(max(math.ceil(10 / min_share), _MIN_COUNTERS), _MAX_COUNTERS)
    )
    grouped = df.select(
        value.alias("value"),
        (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
    )
    sketches = grouped.groupBy("merge_group").agg(
        F.call_function("approx_top_k_accumulate", F.col("value"), n_counters).alias(
            "sketch"
        ),
        F.count("*").alias("n_rows"),
    )
    merged_sketch = F.call_function("approx_top_k_combine", F.col("sketch"), n_counters)
    k = min(math.ceil(2 / min_share), _MAX_COUNTERS)
    top_k = F.call_function("approx_top_k_estimate", merged_sketch, F.lit(k))
    # Group by a constant so that empty input yields no rows; combining zero sketches is an error.
    return (
        sketches.coalesce(core_count(df.sparkSession))
        .groupBy(F.lit("all"))
        .agg(top_k.alias("top"), F.sum("n_rows").alias("n_rows"))
        .coalesce(1)
        .select("n_rows", F.inline("top"))
        .select("item", "count", F.col("count") / F.col("n_rows"))
        .toDF("value", "approx_rows", "share")
        .where(F.col("share") >= min_share)
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    costly_rows: bool = False,
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with few rows per join key.

    The lookup table is broadcast if it fits the broadcast threshold. Otherwise, one pass over `df`
    detects hot keys. Their rows are salted across tasks, and only their lookup rows are replicated.
    Set `costly_rows` to materialize `df` before that pass instead of computing it twice.

    `how` is `left`, `inner`, `left_semi` or `left_anti`.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), keys, how)
    if fits_broadcast(df):
        # The input is too small to overload a task, regardless of skew.
        return df.join(lookup_df, keys, how)
    if costly_rows:
        df = materialize(df)
    if (n_salts := _salt_counts(df, keys)) is None:
        return df.join(lookup_df, keys, how)

    # The partition ID also spreads exact duplicates and, unlike `rand`, is stable on task retries.
    row_salt = F.pmod(F.hash(F.spark_partition_id(), *_hashable_columns(df)), n_salts)
    salted_lookup = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    joined = df.withColumn("_salt", row_salt).join(salted_lookup, [*keys, "_salt"], how)
    return joined.drop("_salt")


def _salt_counts(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return an expression for the number of salt buckets per key, or None if no key is hot.

    A key is hot if it has at least a quarter of an average task's rows, so there are at most four
    per task. Counts are powers of two, so a few set lookups cover any number of hot keys.
    """
    n_tasks = shuffle_partitions(df.sparkSession)
    key_hash = f"xxhash64(`{'`, `'.join(keys)}`)"
    hashes = defaultdict(list)
    for hot_key in frequent_values(df, F.expr(key_hash), 0.25 / n_tasks).collect():
        n_salts = 2 ** math.ceil(math.log2(hot_key.share * n_tasks * _SALTS_PER_TASK))
        hashes[n_salts].append(f"{hot_key.value}L")
    cases = [
        f"WHEN {key_hash} IN ({', '.join(values)}) THEN {n}"
        for n, values in hashes.items()
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None


def _hashable_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
