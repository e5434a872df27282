"""Word splitting and hashing for Spark columns and for arrays within tasks.

A word is a sequence of characters other than ASCII whitespace. A null text has no words.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Tasks process about this much text at a time to bound memory usage. A text is never split.
CHUNK_BYTES = 8 * 1024 * 1024

# The multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


class Words(NamedTuple):
    """Dictionary-encoded texts: text `i` is `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.BinaryArray
    codes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def vocabulary_hashes(self) -> np.ndarray:
        terms = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))

    def hashes(self) -> np.ndarray:
        return self.vocabulary_hashes()[self.codes]


def split_words(texts: pa.Array) -> Words:
    split_texts = pc.ascii_split_whitespace(texts.fill_null(""))
    parts = split_texts.flatten()
    offsets = split_texts.offsets.to_numpy().astype(np.int64)
    # Leading and trailing whitespace produces empty strings.
    is_word = pc.binary_length(parts).to_numpy() > 0
    encoded = parts.filter(is_word).dictionary_encode()
    bounds = offsets - np.searchsorted(np.flatnonzero(~is_word), offsets)
    return Words(
        encoded.dictionary.cast(pa.binary()), encoded.indices.to_numpy(), bounds
    )


def chunk_texts(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that split a batch of texts into chunks of roughly equal byte size."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, dtype=np.int64
    )
    if len(ends):
        target_offsets = np.linspace(
            0, ends[-1], max(round(ends[-1] / chunk_bytes), 1) + 1
        )
        bounds = np.unique(np.searchsorted(ends, target_offsets, side="right"))
        yield from (slice(start, stop) for start, stop in pairwise(bounds.tolist()))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES // 4,
) -> Callable[[str | Column], Column]:
    """Create an Arrow UDF that applies `func` to texts in chunks of bounded size."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunk_texts(texts, chunk_bytes)]
        )

    # Mark as nondeterministic so the optimizer does not re-evaluate it for each filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def joined_hash(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the hashes of two sequences into a 64-bit hash of their concatenation."""
    mixed = left * _GOLDEN_RATIO + right
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MIX_FIRST
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_SECOND
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` hashes, in about log2(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = joined_hash(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """Return the start index of each window of `width` words that fits within a single text."""
    return concat_ranges(bounds[:-1], np.maximum(np.diff(bounds) - width + 1, 0))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
