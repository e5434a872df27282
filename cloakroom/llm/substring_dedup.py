"""Cross-document substring deduplication using a compacted De Bruijn graph.

Each window of `k` words is an edge from its first `k - 1` words to its last `k - 1` words, and each
document is a walk along these edges.

1. Group edges by hash. For each repeated edge, compute its count and whether all walks reach it
   from the same predecessor.
2. Join the edges back to the walks. Two consecutive edges belong to the same nonbranching path if
   the second has a unique predecessor and both have the same count. Any walk that touches such a
   path traverses all of it, so a passage of any length compacts to one row per text chunk (`run`).
3. Reconstruct each path's text from its word offsets, and join paths on the SHA-256 of that text
   (`spelling`). Only spans with identical words match, even if edge hashes collide.
4. Treat the match with the lowest `doc_id` as the source, and remove the span from all later
   documents.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.llm.support.blocks import (
    TEXT_BYTES_PER_BUCKET,
    Row,
    compute_bucket_count,
    assign_buckets,
    run_in_passes,
    is_in_pass,
    join_lookup_results,
    flat_map_rows,
    run_starts,
    to_blocks,
    unpack_binary,
    build_word_chunks,
    read_chunk_words,
)
from cloakroom.llm.support.frames import (
    select_with_original_row,
    restored,
    stored,
    materialize_step,
)
from cloakroom.llm.support.words import Words, window_hashes, window_starts
from cloakroom.operators.skew import lookup_join

_N_PASSES = 2

# Sentinel predecessor for an edge that starts a document or has multiple predecessors.
_BRANCHING = 0

_IS_WHITE_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])

_EDGE_SCHEMA = "bucket int, run long, keys binary, counts binary, entries binary"
_REPEATED_EDGE_SCHEMA = (
    "run long, keys binary, counts binary, has_one_entry binary, bucket int"
)
_DOCUMENT_TYPE = "struct<doc_id long, text_hash long>"
_PATH_SCHEMA = (
    "run long, spelling binary, n_edges long, first struct<doc_id long, start long>, "
    f"walks array<struct<document {_DOCUMENT_TYPE}, owner long, start long>>"
)
_SPANS_TYPE = (
    "array<struct<start long, n_words long, source_id long, source_start long>>"
)
_REMOVAL_SCHEMA = f"document {_DOCUMENT_TYPE}, spans {_SPANS_TYPE}"


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 50,
    text_bytes_per_bucket: int = TEXT_BYTES_PER_BUCKET,
) -> DataFrame:
    """Remove from `text` every word window that also occurs in a document with a lower `doc_id`.

    Windows are matched against the original input. Each word is removed with its trailing
    whitespace; all other text is preserved. Adds `n_removed` and `removed_spans`. Spans may overlap
    and hold `start` and `n_words` in this document, plus `source_id` and `source_start` for the
    source document. Positions are zero-based word offsets.

    Null texts, texts shorter than a window and repeats within a single document are left unchanged.
    Long texts are searched in full. Rows with the same ID are not deduplicated against each other,
    and rows with a null ID are neither modified nor used as sources. Other columns are preserved
    unless an output column has the same name. Empty input produces empty output.
    """
    if window < 1:
        raise ValueError(f"a window has at least one word: {window}")
    document_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )

    def find_spans() -> DataFrame:
        docs_with_id = documents.where(F.col("doc_id").isNotNull())
        chunks = build_word_chunks(docs_with_id, document_key)
        edges = _find_repeated_edges(
            chunks, window, compute_bucket_count(docs_with_id, text_bytes_per_bucket)
        )
        paths = join_lookup_results(
            chunks,
            edges,
            lambda run, matches: _compact_paths(run, matches, window),
            _PATH_SCHEMA,
        )
        first_occurrences = stored(
            paths.groupBy("spelling").agg(F.min("first").alias("source"))
        )
        # Common passages have many walks, so keep the walks with their chunk and out of this join.
        sources = lookup_join(
            paths.select("run", "spelling"), first_occurrences, ["spelling"]
        )
        sources = sources.selectExpr(
            "run AS of_run", "spelling AS of_spelling", "source"
        )
        return (
            paths.drop("first")
            .groupBy("run")
            .cogroup(sources.groupBy("of_run"))
            .applyInArrow(
                lambda chunk_paths, matches: _find_spans_to_remove(
                    chunk_paths, matches, window
                ),
                _REMOVAL_SCHEMA,
            )
            .dropDuplicates(["document"])
        )

    spans = materialize_step(documents.sparkSession, find_spans)
    df = lookup_join(
        select_with_original_row(documents, "text", document_key.alias("document")),
        spans,
        ["document"],
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "text string, n_removed long"
    ).asNondeterministic()
    df = df.withColumn(
        "cut",
        remove_spans_udf(F.when(F.col("spans").isNotNull(), F.col("text")), "spans"),
    )
    output_columns = {
        "text": F.coalesce("cut.text", "text"),
        "n_removed": F.col("cut.n_removed"),
        "removed_spans": F.coalesce("spans", F.array().cast(_SPANS_TYPE)),
    }
    return restored(df.withColumns(output_columns), *output_columns)


def _merge_edges(
    keys: np.ndarray, counts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Aggregate edges by key, returning sorted keys, total counts and predecessors (`entries`).

    Edges without a unique predecessor get `_BRANCHING`.
    """
    order = np.argsort(keys)
    keys, entries = keys[order], entries[order]
    starts = run_starts(keys)
    min_entries = np.minimum.reduceat(entries, starts)
    max_entries = np.maximum.reduceat(entries, starts)
    entries = np.where(min_entries == max_entries, min_entries, _BRANCHING)
    return keys[starts], np.add.reduceat(counts[order], starts), entries


def _locate_keys(
    distinct_keys: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching keys, first in `keys` and then in `distinct_keys`."""
    indices = (
        pc.index_in(pa.array(keys), pa.array(distinct_keys)).fill_null(-1).to_numpy()
    )
    return np.flatnonzero(indices >= 0), indices[indices >= 0]


def _find_repeated_edges(chunks: DataFrame, window: int, n_buckets: int) -> DataFrame:
    """Return blocks of each chunk's repeated edges, with counts and unique-predecessor flags."""

    def reduce_bucket(blocks: pa.Table) -> pa.Table:
        input_keys = unpack_binary(blocks["keys"], np.uint64)
        keys, counts, entries = _merge_edges(
            input_keys,
            unpack_binary(blocks["counts"], np.int64),
            unpack_binary(blocks["entries"], np.uint64),
        )
        is_repeated = counts > 1
        matched, edge_indices = _locate_keys(keys[is_repeated], input_keys)
        chunk_ids = np.repeat(
            blocks["run"].to_numpy(),
            pc.binary_length(blocks["keys"]).to_numpy() // input_keys.itemsize,
        )
        results = to_blocks(
            chunk_ids[matched],
            keys=input_keys[matched],
            counts=counts[is_repeated][edge_indices],
            has_one_entry=entries[is_repeated][edge_indices] != _BRANCHING,
        ).rename_columns({"bucket": "run"})
        bucket = pa.repeat(blocks["bucket"][0], len(results))
        return pa.table(results.append_column("bucket", bucket))

    def run_pass(bucket_range: range) -> DataFrame:
        def emit_edges(run: Row) -> Iterator[pa.RecordBatch]:
            words = read_chunk_words(run)
            hashes = words.hashes()
            starts = window_starts(words.bounds, window)
            keys = window_hashes(hashes, window)
            starts = starts[is_in_pass(keys[starts], n_buckets, bucket_range)]
            # For a given edge, the preceding word identifies the predecessor edge.
            entries = np.insert(hashes, 0, _BRANCHING)
            entries[words.bounds] = _BRANCHING
            ones = np.ones_like(starts)
            keys, counts, entries = _merge_edges(keys[starts], ones, entries[starts])
            yield to_blocks(
                assign_buckets(keys, n_buckets),
                run=run["run"].as_py(),
                keys=keys,
                counts=counts,
                entries=entries,
            )

        return (
            flat_map_rows(chunks, emit_edges, _EDGE_SCHEMA)
            .groupBy("bucket")
            .applyInArrow(reduce_bucket, _REPEATED_EDGE_SCHEMA)
        )

    return run_in_passes(n_buckets, _N_PASSES, run_pass)


def _compact_paths(run: Row, edges: pa.Table, window: int) -> pa.RecordBatch:
    """Return the repeated nonbranching paths in a chunk, each with the walks that traverse it."""
    words = read_chunk_words(run)
    starts = window_starts(words.bounds, window)
    keys = window_hashes(words.hashes(), window)[starts]
    matched, edge_indices = _locate_keys(unpack_binary(edges["keys"], np.uint64), keys)
    starts = starts[matched]
    counts = unpack_binary(edges["counts"], np.int64)[edge_indices]
    # The unique predecessor of a repeated edge is also repeated, so it is the previous element.
    extends_path = unpack_binary(edges["has_one_entry"], bool)[edge_indices] & (
        counts == np.roll(counts, 1)
    )
    heads = np.flatnonzero(~extends_path | (starts != np.roll(starts, 1) + 1))
    starts, n_edges = starts[heads], np.diff(heads, append=len(starts))

    digests = _hash_word_spans(
        words, starts, starts + n_edges + window - 1
    ).dictionary_encode()
    doc_indices = np.searchsorted(words.bounds, starts, side="right") - 1
    documents = run["labels"].values.take(doc_indices)
    starts = starts - words.bounds[doc_indices]
    doc_ids = documents.field("doc_id").to_numpy()
    path_indices = digests.indices.to_numpy()
    order = np.lexsort([starts, doc_ids, path_indices])
    bounds = np.append(run_starts(path_indices[order]), len(order))
    first_walks = order[bounds[:-1]]
    walks = pa.StructArray.from_arrays(
        [documents, doc_indices, starts], ["document", "owner", "start"]
    )
    return pa.record_batch(
        {
            "run": pa.repeat(run["run"], len(first_walks)),
            "spelling": digests.dictionary,
            "n_edges": n_edges[first_walks],
            "first": pa.StructArray.from_arrays(
                [doc_ids, starts], ["doc_id", "start"]
            ).take(first_walks),
            "walks": pa.ListArray.from_arrays(bounds, walks.take(order)),
        }
    )


def _hash_word_spans(
    words: Words, starts: np.ndarray, stops: np.ndarray
) -> pa.BinaryArray:
    """Return the SHA-256 digest of the words in each `[start, stop)` span."""
    delimited_words = pc.binary_join_element_wise(words.vocabulary, b"", b" ").take(
        words.codes
    )
    _, offsets, data = delimited_words.buffers()
    offsets = np.frombuffer(offsets, np.int32)
    text = memoryview(data)
    spans = zip(offsets[starts].tolist(), offsets[stops].tolist())
    return pa.array(
        [hashlib.sha256(text[start:stop]).digest() for start, stop in spans],
        pa.binary(),
    )


def _find_spans_to_remove(paths: pa.Table, sources: pa.Table, window: int) -> pa.Table:
    """Return the spans to remove per document, merging paths adjacent in both it and the source."""
    paths, sources = paths.sort_by("spelling"), sources.sort_by("of_spelling")
    walk_lists = paths["walks"].combine_chunks()
    walks = walk_lists.flatten()
    path_indices = walk_lists.value_parent_indices().to_numpy()
    documents, doc_indices, starts = walks.flatten()
    source_ids, source_starts = (
        field.to_numpy()[path_indices]
        for field in sources["source"].combine_chunks().flatten()
    )
    doc_indices = doc_indices.to_numpy()
    starts = starts.to_numpy()
    order = np.lexsort([starts, doc_indices])
    order = order[(source_ids < documents.field("doc_id").to_numpy())[order]]
    next_starts = (starts + paths["n_edges"].to_numpy()[path_indices])[order]

    alignment = np.column_stack([doc_indices, source_ids, source_starts - starts])[
        order
    ]
    is_head = np.ones(len(order), bool)
    is_head[1:] = np.diff(alignment, axis=0).any(axis=1) | (
        starts[order[1:]] != next_starts[:-1]
    )
    heads = order[is_head]
    n_words = next_starts[np.roll(is_head, -1)] - starts[heads] + window - 1
    spans = pa.StructArray.from_arrays(
        [starts[heads], n_words, source_ids[heads], source_starts[heads]],
        ["start", "n_words", "source_id", "source_start"],
    )
    doc_offsets = run_starts(doc_indices[heads])
    return pa.table(
        {
            "document": documents.take(heads[doc_offsets]),
            "spans": pa.ListArray.from_arrays(
                np.append(doc_offsets, len(heads)), spans
            ),
        }
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed and the removed word count. Skips null texts."""
    starts, n_words = (
        spans.values.field(name).to_numpy() for name in ("start", "n_words")
    )
    bounds = spans.offsets.to_numpy()
    stops = starts + n_words
    text_bytes = texts.cast(pa.binary()).to_pylist()
    n_removed = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(texts.is_valid()):
        text, span_slice = np.frombuffer(text_bytes[row], np.uint8), slice(
            *bounds[row : row + 2]
        )
        is_space = _IS_WHITE_SPACE[text]
        word_starts = np.flatnonzero(
            ~is_space & np.concatenate([[True], is_space[:-1]])
        )
        n_positions = len(word_starts) + 1
        start_counts, stop_counts = (
            np.bincount(pos[span_slice], minlength=n_positions)
            for pos in (starts, stops)
        )
        keep_mask = np.cumsum(start_counts - stop_counts)[:-1] == 0
        sizes = np.diff(np.concatenate([[0], word_starts, [len(text)]]))
        text_bytes[row] = text[
            np.repeat(np.concatenate([[True], keep_mask]), sizes)
        ].tobytes()
        n_removed[row] = np.count_nonzero(~keep_mask)
    cleaned_texts = pa.array(text_bytes, pa.binary()).view(pa.string())
    return pa.StructArray.from_arrays([cleaned_texts, n_removed], ["text", "n_removed"])
