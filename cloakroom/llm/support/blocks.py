"""Utilities for shuffling per-word data as packed arrays.

With one row per word, row overhead would be many times the size of the corpus. Instead, each task
buckets its entries by their 64-bit key and emits one row (a block) per bucket. Spark shuffles and
groups blocks like any other rows. Tasks pre-aggregate by key, so even the most frequent word adds
only one entry per text chunk to its bucket.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.llm.support.frames import stored
from cloakroom.llm.support.words import Words, split_words, chunk_texts

Row = dict[str, pa.Scalar]

# Each word takes at least two bytes, so a bucket holds at most half this many entries.
TEXT_BYTES_PER_BUCKET = 6 * 1024 * 1024


def compute_bucket_count(documents: DataFrame, text_bytes_per_bucket: int) -> int:
    n_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0]
    return math.ceil((n_bytes or 1) / text_bytes_per_bucket)


def assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Range-partition keys into buckets, so that sorted keys are already grouped by bucket."""
    return ((keys >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(
        np.int32
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def to_blocks(buckets: np.ndarray, **columns: np.ndarray | int | str) -> pa.RecordBatch:
    """Build one row per run of equal buckets, slicing and packing arrays and repeating scalars."""
    starts = run_starts(buckets)
    bounds = np.append(starts, len(buckets))
    blocks = {
        name: (
            pack_binary(value, bounds)
            if np.ndim(value)
            else pa.repeat(value, len(starts))
        )
        for name, value in columns.items()
    }
    return pa.record_batch({"bucket": buckets[starts], **blocks})


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Pack the values between each pair of consecutive bounds into one binary value."""
    offsets = pa.array(
        bounds * values.itemsize * math.prod(values.shape[1:]), pa.int32()
    )
    data = pa.py_buffer(np.ascontiguousarray(values).ravel())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], data]
    )


def unpack_binary(
    blocks: pa.ChunkedArray | pa.Array | pa.Scalar, dtype: type
) -> np.ndarray:
    """Unpack one or more blocks, in order, into a single array."""
    parts = [blocks.as_py()] if isinstance(blocks, pa.Scalar) else blocks.to_pylist()
    return np.frombuffer(b"".join(parts), dtype)


def build_word_chunks(documents: DataFrame, label: Column) -> DataFrame:
    """Split documents into words and materialize one row per chunk of a few megabytes.

    `run` is the chunk ID and `labels` identifies the chunk's documents. Use `read_chunk_words` to
    read their words.
    """
    labelled = documents.select(label.alias("label"), "text")

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                words = split_words(batch["text"][chunk])
                labels = batch["label"][chunk]
                yield pa.record_batch(
                    {
                        "labels": pa.ListArray.from_arrays([0, len(labels)], labels),
                        "vocabulary": [
                            b" ".join(words.vocabulary.to_numpy(zero_copy_only=False))
                        ],
                        "codes": [words.codes.tobytes()],
                        "bounds": [words.bounds.tobytes()],
                    }
                )

    label_type = labelled.schema["label"].dataType.simpleString()
    schema = (
        f"labels array<{label_type}>, vocabulary binary, codes binary, bounds binary"
    )
    chunks = labelled.mapInArrow(split_batches, schema)
    return stored(chunks.withColumn("run", F.monotonically_increasing_id()))


def read_chunk_words(chunk: Row, lower_case: bool = False) -> Words:
    """Deserialize the words of a stored chunk.

    `lower_case` lowercases ASCII letters only and may leave duplicates in the vocabulary.
    """
    vocab_bytes = chunk["vocabulary"].as_py()
    vocabulary = pa.array(
        (vocab_bytes.lower() if lower_case else vocab_bytes).split(), pa.binary()
    )
    return Words(
        vocabulary,
        unpack_binary(chunk["codes"], np.int32),
        unpack_binary(chunk["bounds"], np.int64),
    )


def flat_map_rows(
    df: DataFrame, func: Callable[[Row], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Map each large input row to zero or more output rows."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(batch.num_rows):
                yield from func(_get_row(batch, index))

    return df.mapInArrow(apply, schema)


def run_in_passes(
    n_buckets: int, n_passes: int, step: Callable[[range], DataFrame]
) -> DataFrame:
    """Run `step` on one bucket range at a time to reduce peak disk usage, and union the results."""
    buckets_per_pass = math.ceil(n_buckets / n_passes)
    bucket_ranges = [
        range(start, start + buckets_per_pass)
        for start in range(0, n_buckets, buckets_per_pass)
    ]
    return reduce(
        DataFrame.unionByName,
        [stored(step(bucket_range)) for bucket_range in bucket_ranges],
    )


def is_in_pass(keys: np.ndarray, n_buckets: int, bucket_range: range) -> np.ndarray:
    buckets = assign_buckets(keys, n_buckets)
    return (buckets >= bucket_range.start) & (buckets < bucket_range.stop)


def join_lookup_results(
    chunks: DataFrame,
    lookup_results: DataFrame,
    func: Callable[[Row, pa.Table], pa.RecordBatch],
    schema: str,
    n_passes: int = 1,
) -> DataFrame:
    """Cogroup chunks with their lookup results on `run`, apply `func` and materialize the output.

    `func` receives a chunk and its result blocks, sorted by bucket.
    """
    pass_index = F.pmod(F.xxhash64("run"), n_passes)

    def apply(chunk: pa.Table, blocks: pa.Table) -> pa.Table:
        return pa.table(func(_get_row(chunk, 0), blocks.sort_by("bucket")))

    def run_pass(bucket_range: range) -> DataFrame:
        left, right = (
            df.where(pass_index == bucket_range.start).groupBy("run")
            for df in (chunks, lookup_results)
        )
        return left.cogroup(right).applyInArrow(apply, schema)

    return run_in_passes(n_passes, n_passes, run_pass)


def _get_row(batch: pa.RecordBatch | pa.Table, index: int) -> Row:
    return {name: batch[name][index] for name in batch.column_names}
