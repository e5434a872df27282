"""Shuffle rows into shards deterministically using a Feistel permutation of row numbers.

A row's shuffled position depends only on its row number, the row count and the seed. The row number
can be recovered from the shard and slot, so readers can seek or resume without an index. Only
built-in functions are used. See Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (2002).
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.llm.support.frames import (
    select_with_original_row,
    with_non_inlined_columns,
    restored,
    stored,
)

_N_FEISTEL_ROUNDS = 6

# Fewer than 2 * side values are out of range, so cycle walking cannot hit this limit on small
# tables. On larger tables, each step stays out of range with probability below 1/32.
_MAX_CYCLE_WALK_STEPS = 128

# Number of low bits that `monotonically_increasing_id` uses for the row offset within a partition.
_PARTITION_OFFSET_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of the integers 0 to `size - 1`.

    The Feistel network operates on pairs of digits, over a domain of `size` rounded up to a perfect
    square. Out-of-range outputs are permuted again until they fall in range (cycle walking).
    """

    size: int
    seed: int

    def forward(self, index: Column) -> Column:
        def apply_round(value: Column, round_index: Column) -> Column:
            high, low = self._digits(value)
            return low * self._side + F.pmod(
                high + self._scrambled(low, round_index), self._side
            )

        return self._walk(index, apply_round, range(_N_FEISTEL_ROUNDS))

    def backward(self, position: Column) -> Column:
        def invert_round(value: Column, round_index: Column) -> Column:
            high, low = self._digits(value)
            return (
                F.pmod(low - self._scrambled(high, round_index), self._side)
                * self._side
                + high
            )

        return self._walk(position, invert_round, range(_N_FEISTEL_ROUNDS)[::-1])

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    def _digits(self, value: Column) -> tuple[Column, Column]:
        return F.call_function("div", value, F.lit(self._side)), value % self._side

    def _scrambled(self, digit: Column, round_index: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("long"), round_index, digit), self._side
        )

    def _walk(
        self, start: Column, round_fn: Callable[[Column, Column], Column], rounds: range
    ) -> Column:
        def apply_network(value: Column) -> Column:
            return F.aggregate(F.lit(list(rounds)), value, round_fn)

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_MAX_CYCLE_WALK_STEPS)),
            apply_network(start.cast("long")),
            lambda value, _: F.when(value < self.size, value).otherwise(
                apply_network(value)
            ),
            lambda value: F.when(value < self.size, value).otherwise(
                F.raise_error("a number did not walk back into the permutation's range")
            ),
        )


def shard_documents(documents: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add `row_number`, `shard` and `slot` to each document.

    Shard sizes differ by at most one row, and slots in each shard are contiguous from 0. Rows are
    numbered by `doc_id` (nulls first), then by a hash of `text`, so the result is independent of
    input order and partitioning. Rows tied on both keys get consecutive numbers in arbitrary order.
    Texts, including nulls, are unchanged. Other columns are preserved unless an output column has
    the same name. Empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard: {n_shards}")
    numbered_df, n_rows = _with_row_numbers(
        select_with_original_row(
            documents, "doc_id", F.xxhash64("text").alias("text_hash")
        ),
        "doc_id",
        "text_hash",
    )
    permutation = FeistelPermutation(n_rows, seed)
    sharded_df = with_non_inlined_columns(
        numbered_df, position=permutation.forward(F.col("row_number"))
    ).withColumns(
        {
            "shard": (F.col("position") % n_shards).cast("int"),
            "slot": F.call_function("div", F.col("position"), F.lit(n_shards)),
        }
    )
    return restored(sharded_df, "row_number", "shard", "slot")


def row_number_at(
    shard: Column, slot: Column, n_rows: int, n_shards: int, seed: int = 0
) -> Column:
    """Return the row number that `shard_documents` maps to the given shard and slot."""
    return FeistelPermutation(n_rows, seed).backward(slot * n_shards + shard)


def write_shards(
    sharded_df: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet to a new directory, with one file of consecutive slots per `shard=S/part=P`.

    Each file is sorted by slot. Parts are written in parallel, so even a few large shards can use
    a large cluster. Any existing `part` column is replaced.
    """
    parts_df = sharded_df.withColumn(
        "part", F.call_function("div", F.col("slot"), F.lit(rows_per_file))
    )
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(output_dir)


def _with_row_numbers(df: DataFrame, *sort_keys: str) -> tuple[DataFrame, int]:
    """Return `df` with a zero-based `row_number` ordered by `sort_keys`, and the total row count.

    Rows are numbered within each range partition, then offset by the counts of earlier partitions.
    """
    # Break ties by input partition ID so that even duplicate rows spread across range partitions.
    sort_keys = (*sort_keys, "origin")
    sorted_df = stored(
        df.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("range", F.spark_partition_id())
        .withColumn(
            "place", F.monotonically_increasing_id() % 2**_PARTITION_OFFSET_BITS
        )
    )
    # An unpartitioned window is safe here: its input has only one row per shuffle partition.
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        sorted_df.groupBy("range")
        .count()
        .select(
            "range",
            F.zeroifnull(F.sum("count").over(preceding_window)).alias("rows_before"),
        )
    )
    joined_df = sorted_df.join(F.broadcast(offsets), "range")
    return (
        joined_df.withColumn("row_number", F.col("rows_before") + F.col("place")),
        sorted_df.count(),
    )
