"""A blocked Bloom filter stored as a table, so it can scale beyond one machine.

Each row holds one 256-bit block. A key sets eight bits, all in the block selected by its hash.
Building the filter is an aggregation, and a lookup is a join on the block index.
At 16 bits per key, the false positive rate is about 0.15%.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_COLUMNS = ["word0", "word1", "word2", "word3"]
_KEYS_PER_BLOCK = 16


def compute_block_count(n_keys: int) -> int:
    return max(math.ceil(n_keys / _KEYS_PER_BLOCK), 1)


def build_bloom_filter(df: DataFrame, keys: Sequence[str], n_blocks: int) -> DataFrame:
    """Build a Bloom filter over `keys`. It stores only the bits and its size, `n_blocks`."""
    return (
        df.groupBy(_block_index(keys, n_blocks).alias("block"))
        .agg(*[F.bit_or(mask).alias(word) for word, mask in _bit_masks(keys).items()])
        .withColumn("n_blocks", F.lit(n_blocks).cast("bigint"))
    )


def with_membership(
    df: DataFrame, keys: Sequence[str], bloom: DataFrame, flag_col: str
) -> DataFrame:
    """Add a membership flag to rows with distinct keys. False means definitely absent."""
    size_row = bloom.select("n_blocks").first()
    might_contain = F.col("n_blocks").isNotNull()
    for word, mask in _bit_masks(keys).items():
        might_contain &= F.col(word).bitwiseAND(mask) == mask
    return (
        df.withColumn("block", _block_index(keys, size_row.n_blocks if size_row else 1))
        .join(bloom, "block", "left")
        .select(*df.columns, might_contain.alias(flag_col))
    )


def _block_index(keys: Sequence[str], n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("block"), *keys), F.lit(n_blocks))


def _bit_masks(keys: Sequence[str]) -> dict[str, Column]:
    """Return a mask per word that sets two bits, each positioned by six bits of the key hash."""
    key_hash = F.xxhash64(F.lit("bits"), *keys)

    def mask(index: int) -> Column:
        position = F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), position)

    return {
        word: mask(2 * i).bitwiseOR(mask(2 * i + 1))
        for i, word in enumerate(_WORD_COLUMNS)
    }
