"""Pack tokenized documents into training sequences using Karmarkar-Karp differencing.

Each task tokenizes its documents and packs them a few hundred sequences at a time. This keeps
padding to about 1% without a shuffle, so large sources or duplicate groups cannot cause task skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.llm.differencing import pack_windows
from cloakroom.llm.support.blocks import pack_binary
from cloakroom.llm.support.frames import coalesce_small_input
from cloakroom.llm.support.words import lengths_to_offsets, concat_ranges, chunk_texts
from cloakroom.llm.tokenizing import TextEncoder, read_tokenizer_definition

ID_BYTES = 4

_SEQUENCE_SCHEMA = (
    "n_tokens long, ids binary, "
    "pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"
)

_PACKED_TEXT_BYTES = 4 * 1024 * 1024


def pack_documents(
    documents: DataFrame,
    capacity: int = 4096,
    eos_id: int = 2,
    padding_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Pack `doc_id`, `text` rows into sequences with `sequence_id`, `n_tokens`, `ids`, `pieces`.

    Each document is tokenized and terminated with `eos_id`. It is split only if it exceeds
    `capacity`. `ids` holds little-endian 32-bit integers, padded to `capacity` unless `n_tokens` is
    a power of two. Each piece maps a document's token range (`start`, `length`) to its `offset` in
    the sequence.

    Null or empty texts encode to just `eos_id`. Duplicate rows and rows with null IDs are packed
    normally, other columns are ignored, and empty input returns an empty result. Length ties are
    broken by ID hash, then by text. The result therefore depends on input partitioning but not on
    row order within a partition, and task retries are deterministic.
    """
    sc = documents.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(
        {"definition": read_tokenizer_definition(tokenizer_path)}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcast values across tasks, preserving the encoder's word cache.
        encoder = tokenizer_broadcast.value.setdefault(
            "encoder", TextEncoder(tokenizer_broadcast.value["definition"])
        )
        for batch in batches:
            for chunk in chunk_texts(batch["text"], _PACKED_TEXT_BYTES):
                encoded = encoder.encode(batch["text"][chunk])
                offsets = encoded.offsets.to_numpy().astype(np.int64)
                token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], eos_id)
                doc_tokens = np.diff(offsets) + 1
                yield _pack_chunk(
                    batch["doc_id"][chunk], token_ids, doc_tokens, capacity, padding_id
                )

    # Avoid tiny partitions, since each task can leave one sequence partially filled.
    texts = coalesce_small_input(documents.select(F.col("doc_id").cast("long"), "text"))
    sorted_df = texts.sortWithinPartitions(F.xxhash64("doc_id"), "text")
    sequences = sorted_df.mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def _pack_chunk(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_tokens: np.ndarray,
    capacity: int,
    padding_id: int,
) -> pa.RecordBatch:
    n_pieces = -(-doc_tokens // capacity)
    doc_index = np.repeat(np.arange(len(doc_tokens)), n_pieces)
    start = concat_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
    length = np.minimum(doc_tokens[doc_index] - start, capacity)

    partial_pieces = np.flatnonzero(length < capacity)
    bins = [
        partial_pieces[items]
        for items in pack_windows(length[partial_pieces].tolist(), capacity)
    ]
    bins.extend(np.flatnonzero(length == capacity)[:, None])
    order = np.concatenate(bins)
    doc_index, start, length = doc_index[order], start[order], length[order]

    piece_bounds = lengths_to_offsets([len(bin_pieces) for bin_pieces in bins])
    sequence_index = np.repeat(np.arange(len(bins)), np.diff(piece_bounds))
    n_tokens = np.add.reduceat(length, piece_bounds[:-1])
    offset = (
        lengths_to_offsets(length)[:-1] - lengths_to_offsets(n_tokens)[sequence_index]
    )

    sequence_bounds = lengths_to_offsets(
        np.where(np.bitwise_count(n_tokens) == 1, n_tokens, capacity)
    )
    packed_ids = np.full(sequence_bounds[-1], padding_id, "<u4")
    src_offsets = lengths_to_offsets(doc_tokens)[doc_index] + start
    dst_offsets = sequence_bounds[sequence_index] + offset
    for src, dst, size in zip(
        src_offsets.tolist(), dst_offsets.tolist(), length.tolist()
    ):
        packed_ids[dst : dst + size] = token_ids[src : src + size]

    pieces = pa.StructArray.from_arrays(
        [doc_ids.take(doc_index), start, length, doc_tokens[doc_index], offset],
        ["doc_id", "start", "length", "doc_tokens", "offset"],
    )
    return pa.record_batch(
        {
            "n_tokens": n_tokens,
            "ids": pack_binary(packed_ids, sequence_bounds),
            "pieces": pa.ListArray.from_arrays(piece_bounds, pieces),
        }
    )
