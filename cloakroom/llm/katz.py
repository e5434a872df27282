"""An n-gram language model with Good-Turing discounts and Katz backoff.

    P(w | h) = discounted count of (h, w) / total of h     if (h, w) was seen
             = backoff weight of h * P(w | h without its first word)     otherwise

The backoff weight of `h` redistributes the discounted probability mass to exactly the words not
seen after `h`, so each distribution sums to 1. The discounted unigram mass is shared by
out-of-vocabulary words, whose number is estimated as in Chao (1984). See Katz, "Estimation of
Probabilities from Sparse Data for the Language Model Component of a Speech Recognizer" (1987).

N-grams are never pruned, so the model grows with the corpus. It is stored in hash-partitioned
tables, which texts are joined against. Words are identified by 64-bit hashes.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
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
from cloakroom.llm.support.frames import WIDE_ROW_OPTIONS, stored, materialize_step
from cloakroom.llm.support.words import (
    Words,
    joined_hash,
    concat_ranges,
    split_words,
    chunk_texts,
)
from cloakroom.runtime.workspace import create_temp_folder, short_lived_folders

# Counts above this are considered reliable and are not discounted.
_MAX_DISCOUNTED_COUNT = 5

# Discounting needs the frequency of counts 0 to _MAX_DISCOUNTED_COUNT + 1, plus an overflow bin.
_N_FREQUENCIES = _MAX_DISCOUNTED_COUNT + 3

# Whitespace is never a word, so it is safe to use for the start-of-text and end-of-text tokens.
_BOUNDARY_TOKEN_HASHES = np.array(
    [xxhash.xxh3_64_intdigest(token) for token in (b" ", b"\n")], np.uint64
)

_BLOCK_SCHEMA = "bucket int, part string, keys binary, values binary"

# Joins with the model run in this many passes to keep disk usage below four times the input size.
_NORMALIZING_WAVES, _SCORING_WAVES = 2, 4

# Maps each model part to its lookup keys (possibly duplicated) and each token's index into them.
_LookupRequests = dict[str, tuple[np.ndarray, np.ndarray | slice]]


@dataclass(frozen=True)
class SmoothingParams:
    """Global smoothing parameters. `discounts[n - 1][c]` is the factor for n-gram count `c`."""

    n_tokens: int
    n_distinct: int
    n_unseen: int
    discounts: list[np.ndarray]

    def discounted(self, n: int, counts: np.ndarray) -> np.ndarray:
        return (
            counts
            * self.discounts[n - 1][
                np.minimum(counts, _MAX_DISCOUNTED_COUNT + 1).astype(int)
            ]
        )


@dataclass(frozen=True)
class KatzModel:
    """A fitted model: one table per order `n`, starting at 1, with two packed rows per bucket.

    The `counts n` part holds each n-gram's count. The `contexts n` part holds the total count and
    backoff weight of each context, i.e. the first `n - 1` words of an observed n-gram.
    """

    tables: list[DataFrame]
    n_buckets: int
    smoothing: SmoothingParams


def fit_katz(
    documents: DataFrame,
    order: int = 2,
    text_bytes_per_bucket: int = TEXT_BYTES_PER_BUCKET,
) -> KatzModel:
    """Count all n-grams of up to `order` tokens in `text` and compute their backoff weights.

    Tokens are the ASCII-lowercased words plus one end token; a null text has only the end token.
    Duplicate rows are counted each time. With empty input, every token is unseen and has
    probability 1.
    """
    if order < 1:
        raise ValueError(f"an n-gram has at least one token: {order}")
    n_buckets = compute_bucket_count(documents, text_bytes_per_bucket)
    folders = [
        create_temp_folder(documents.sparkSession, "ngrams") for _ in range(order)
    ]
    with short_lived_folders():
        count_tables = [
            stored(_count_ngrams(documents, n, n_buckets)) for n in range(1, order + 1)
        ]
        model = KatzModel([], n_buckets, _fit_smoothing(count_tables))
        for ngram_counts, folder in zip(count_tables, folders):
            model.tables.append(
                stored(_build_next_order_table(model, ngram_counts), folder)
            )
    return model


def score_documents(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Score each row's `text`, returning `doc_id`, `n_tokens`, `n_known` and two log10 scores.

    `score` uses the Katz model. `base_score` uses a unigram model with add-0.5 smoothing and one
    unknown token. `n_known` is the number of tokens seen in training. Null text is treated as
    empty, long texts are not truncated, and identical texts get identical scores. Null and
    duplicate IDs pass through, other columns are ignored, and empty input produces empty output.
    """
    order = len(model.tables)
    smoothing = model.smoothing

    def build_requests(chunk: Row) -> _LookupRequests:
        hashes, codes = _token_windows(read_chunk_words(chunk, lower_case=True), order)
        requests = {}
        for n in range(1, order + 1):
            requests[f"counts {n}"] = _build_lookup_keys(
                hashes, codes[-n:], len(codes[0])
            )
            requests[f"contexts {n}"] = _build_lookup_keys(
                hashes, codes[-n:-1], len(codes[0])
            )
        return requests

    def score_chunk(chunk: Row, lookups: dict[str, np.ndarray]) -> pa.RecordBatch:
        n_tokens = np.diff(unpack_binary(chunk["bounds"], np.int64)) + 1
        starts = np.cumsum(n_tokens) - n_tokens
        counts = lookups["counts 1"][:, 0]
        base_probs = (counts + 0.5) / (
            smoothing.n_tokens + 0.5 * (smoothing.n_distinct + 1)
        )
        return pa.record_batch(
            {
                "doc_id": chunk["labels"].values,
                "n_tokens": n_tokens,
                "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                "base_score": np.add.reduceat(np.log10(base_probs), starts),
                "score": np.add.reduceat(
                    np.log10(_backoff_probabilities(order, lookups, smoothing)), starts
                ),
            }
        )

    def compute_scores() -> DataFrame:
        chunks = build_word_chunks(documents, F.col("doc_id").cast("long"))
        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        return _join_model(
            chunks,
            build_requests,
            score_chunk,
            schema,
            model.tables,
            model.n_buckets,
            _SCORING_WAVES,
        )

    return materialize_step(documents.sparkSession, compute_scores)


def save_model(model: KatzModel, folder: str) -> None:
    """Save a model to a new folder. An unsaved model is lost when the Spark application ends."""
    for n, table in enumerate(model.tables, start=1):
        table.write.options(**WIDE_ROW_OPTIONS).parquet(f"{folder}/ngrams/n={n}")
    params = vars(model.smoothing) | {"n_buckets": model.n_buckets}
    params_json = F.lit(json.dumps(params, default=np.ndarray.tolist))
    model.tables[0].sparkSession.range(0, 1, 1, 1).select(params_json).write.text(
        f"{folder}/smoothing"
    )


def load_model(spark: SparkSession, folder: str) -> KatzModel:
    params = json.loads(spark.read.text(f"{folder}/smoothing").first().value)
    n_buckets = params.pop("n_buckets")
    discounts = list(np.array(params.pop("discounts")))
    tables = [
        spark.read.parquet(f"{folder}/ngrams/n={n + 1}") for n in range(len(discounts))
    ]
    return KatzModel(tables, n_buckets, SmoothingParams(**params, discounts=discounts))


def good_turing_discounts(frequencies: np.ndarray) -> np.ndarray:
    """Return the Katz discount factor for each count from 0, given the frequency of each count.

    If the frequencies are too irregular to give a factor between 0 and 1, fall back to an absolute
    discount of 0.5 for that count.
    """
    counts = np.arange(1, _MAX_DISCOUNTED_COUNT + 1)
    cutoff = _MAX_DISCOUNTED_COUNT + 1
    with np.errstate(divide="ignore", invalid="ignore"):
        turing_ratios = (
            (counts + 1) * frequencies[counts + 1] / (counts * frequencies[counts])
        )
        correction = cutoff * frequencies[cutoff] / frequencies[1]
        factors = (turing_ratios - correction) / (1 - correction)
    discounts = np.where((factors > 0) & (factors < 1), factors, 1 - 0.5 / counts)
    return np.concatenate([[1.0], discounts, [1.0]])


def _backoff_probabilities(
    n: int, lookups: dict[str, np.ndarray], smoothing: SmoothingParams
) -> np.ndarray:
    """Return each token's probability given the preceding `n - 1` tokens."""
    lower_order_probs = (
        _backoff_probabilities(n - 1, lookups, smoothing)
        if n > 1
        else 1 / smoothing.n_unseen
    )
    counts, (totals, weights) = lookups[f"counts {n}"][:, 0], lookups[f"contexts {n}"].T
    seen_probs = smoothing.discounted(n, counts) / np.maximum(totals, 1)
    return np.where(
        counts > 0, seen_probs, np.where(totals > 0, weights, 1) * lower_order_probs
    )


def _token_windows(words: Words, n: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the hash of each token code and `n` code columns: the context, then the token."""
    start_code = len(words.vocabulary)
    end_code = len(words.vocabulary) + 1
    n_tokens = words.counts() + 1
    tokens = np.insert(words.codes, words.bounds[1:], end_code)
    text_starts = np.cumsum(n_tokens) - n_tokens
    columns = [tokens]
    for lag in range(1, n):
        lagged = np.roll(tokens, lag)
        lagged[concat_ranges(text_starts, np.minimum(n_tokens, lag))] = start_code
        columns.insert(0, lagged)
    return np.concatenate([words.vocabulary_hashes(), _BOUNDARY_TOKEN_HASHES]), columns


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Combine each row of word hashes into a single key."""
    return (
        reduce(joined_hash, ngrams.T)
        if ngrams.shape[1]
        else np.zeros(len(ngrams), np.uint64)
    )


def _build_lookup_keys(
    hashes: np.ndarray, columns: list[np.ndarray], n_tokens: int
) -> tuple[np.ndarray, np.ndarray | slice]:
    """Return lookup keys, deduplicated where that is cheap, and each token's index into them."""
    if len(columns) > 1:
        return reduce(joined_hash, [hashes[codes] for codes in columns]), slice(None)
    return (
        (hashes, columns[0])
        if columns
        else (np.zeros(1, np.uint64), np.zeros(n_tokens, int))
    )


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the sum of values per key, in ascending key order."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    return order[starts], np.add.reduceat(values.take(order, axis=0), starts)


def _count_ngrams(documents: DataFrame, n: int, n_buckets: int) -> DataFrame:
    """Return each bucket's n-grams, their counts, the total, and the frequency of small counts."""

    def aggregate_counts(ngrams: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        keys = _hash_ngrams(ngrams)
        indices, counts = _sum_by_key(keys, counts)
        buckets = assign_buckets(keys[indices], n_buckets)
        return to_blocks(buckets, ngrams=ngrams.take(indices, axis=0), counts=counts)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunk_texts(batch["text"]):
                hashes, codes = _token_windows(
                    split_words(pc.ascii_lower(batch["text"][chunk])), n
                )
                if n == 1:
                    counts = np.bincount(codes[0]).astype(float)
                    yield aggregate_counts(hashes[counts > 0, None], counts[counts > 0])
                else:
                    yield aggregate_counts(
                        hashes[np.column_stack(codes)], np.ones(len(codes[0]))
                    )

    def merge_counts(blocks: pa.Table) -> pa.Table:
        ngrams = unpack_binary(blocks["ngrams"], np.uint64).reshape(-1, n)
        merged = pa.table(
            aggregate_counts(ngrams, unpack_binary(blocks["counts"], float))
        )
        counts = unpack_binary(merged["counts"], float).astype(np.int64)
        frequencies = np.bincount(
            np.minimum(counts, _N_FREQUENCIES - 1), minlength=_N_FREQUENCIES
        )
        merged = merged.append_column("n_tokens", [[int(counts.sum())]])
        return merged.append_column("frequencies", [[frequencies.tolist()]])

    schema = "bucket int, ngrams binary, counts binary"
    partial_counts = (
        documents.select("text").mapInArrow(count_partition, schema).groupBy("bucket")
    )
    return partial_counts.applyInArrow(
        merge_counts, f"{schema}, n_tokens long, frequencies array<long>"
    )


def _fit_smoothing(count_tables: list[DataFrame]) -> SmoothingParams:
    frequency_sums = [
        F.sum(F.col("frequencies")[count]) for count in range(_N_FREQUENCIES)
    ]
    agg_exprs = [F.zeroifnull(total) for total in (*frequency_sums, F.sum("n_tokens"))]
    totals = np.array([table.agg(*agg_exprs).first() for table in count_tables])
    _, n_singletons, n_doubletons, *other_frequencies, n_tokens = totals[0].tolist()
    return SmoothingParams(
        n_tokens=n_tokens,
        n_distinct=n_singletons + n_doubletons + sum(other_frequencies),
        n_unseen=max(n_singletons * (n_singletons - 1) // (2 * n_doubletons + 2), 1),
        discounts=[
            good_turing_discounts(frequencies) for frequencies in totals[:, :-1]
        ],
    )


def _build_next_order_table(model: KatzModel, ngram_counts: DataFrame) -> DataFrame:
    """Build the model table from n-gram counts one order above the model's current highest."""
    n = len(model.tables) + 1
    n_buckets = model.n_buckets
    smoothing = model.smoothing

    def unpack_ngrams(block: Row) -> np.ndarray:
        return unpack_binary(block["ngrams"], np.uint64).reshape(-1, n)

    def build_requests(block: Row) -> _LookupRequests:
        suffixes = unpack_ngrams(block)[:, 1:]
        return {
            f"counts {n - 1}": (_hash_ngrams(suffixes), slice(None)),
            f"contexts {n - 1}": (_hash_ngrams(suffixes[:, :-1]), slice(None)),
        }

    def pack_blocks(part: str, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        return to_blocks(
            assign_buckets(keys, n_buckets),
            part=f"{part} {n}",
            keys=keys,
            values=values,
        )

    def build_count_blocks(block: Row) -> Iterator[pa.RecordBatch]:
        yield pack_blocks(
            "counts",
            _hash_ngrams(unpack_ngrams(block)),
            unpack_binary(block["counts"], float),
        )

    def sum_by_context(block: Row, lookups: dict[str, np.ndarray]) -> pa.RecordBatch:
        counts = unpack_binary(block["counts"], float)
        keys = _hash_ngrams(unpack_ngrams(block)[:, :-1])
        lower_order_probs = np.zeros(len(counts))
        if n > 1:
            lower_order_probs = smoothing.discounted(
                n - 1, lookups[f"counts {n - 1}"][:, 0]
            )
            lower_order_probs /= lookups[f"contexts {n - 1}"][:, 0]
        leftover = counts - smoothing.discounted(n, counts)
        indices, sums = _sum_by_key(
            keys, np.column_stack([counts, leftover, lower_order_probs])
        )
        return pack_blocks("contexts", keys[indices], sums)

    def compute_backoff_weights(blocks: pa.Table) -> pa.Table:
        keys = unpack_binary(blocks["keys"], np.uint64)
        indices, sums = _sum_by_key(
            keys, unpack_binary(blocks["values"], float).reshape(-1, 3)
        )
        totals, leftover, lower_order_mass = sums.T
        # A context with no discounted counts has no leftover mass, so add a count for unseen words.
        totals = totals + (leftover == 0)
        leftover = leftover + (leftover == 0)
        weights = leftover / totals / (1 - lower_order_mass)
        return pa.table(
            pack_blocks("contexts", keys[indices], np.column_stack([totals, weights]))
        )

    blocks = ngram_counts.selectExpr("bigint(bucket) AS run", "ngrams", "counts")
    if lower_order_tables := model.tables[-1:]:
        partial_sums = _join_model(
            blocks,
            build_requests,
            sum_by_context,
            _BLOCK_SCHEMA,
            lower_order_tables,
            n_buckets,
            _NORMALIZING_WAVES,
        )
    else:
        partial_sums = flat_map_rows(
            blocks, lambda block: [sum_by_context(block, {})], _BLOCK_SCHEMA
        )
    contexts = partial_sums.groupBy("bucket").applyInArrow(
        compute_backoff_weights, _BLOCK_SCHEMA
    )
    return flat_map_rows(blocks, build_count_blocks, _BLOCK_SCHEMA).unionByName(
        contexts
    )


def _join_model(
    chunks: DataFrame,
    build_requests: Callable[[Row], _LookupRequests],
    process_chunk: Callable[[Row, dict[str, np.ndarray]], pa.RecordBatch],
    schema: str,
    tables: list[DataFrame],
    n_buckets: int,
    n_passes: int,
) -> DataFrame:
    """Look up each chunk's keys in the model and pass the values to `process_chunk`.

    Missing keys return zeros. Each chunk requests its distinct keys in sorted order and receives
    the values in the same order, so the keys do not need to be shuffled back.
    """

    def look_up_keys(requests: pa.Table, entries: pa.Table) -> pa.Table:
        part = requests["part"][0].as_py() if len(requests) else ""
        width = 2 if part.startswith("contexts") else 1
        # Append a sentinel entry of zeros for keys that are missing from the bucket.
        keys = np.append(
            unpack_binary(entries["keys"], np.uint64), np.uint64(2**64 - 1)
        )
        values = np.append(
            unpack_binary(entries["values"], float), np.zeros(width)
        ).reshape(-1, width)
        requested_keys = unpack_binary(requests["keys"], np.uint64)
        indices = np.searchsorted(keys, requested_keys)
        indices[keys[indices] != requested_keys] = -1
        request_ids = np.repeat(
            np.arange(len(requests)), pc.binary_length(requests["keys"]).to_numpy() // 8
        )
        responses = to_blocks(request_ids, values=values.take(indices, axis=0))
        return requests.drop_columns("keys").append_column(
            "values", responses["values"]
        )

    def run_lookup_pass(bucket_range: range) -> DataFrame:
        def partition_requests(chunk: Row) -> Iterator[pa.RecordBatch]:
            for part, (keys, _) in build_requests(chunk).items():
                keys = np.sort(keys[is_in_pass(keys, n_buckets, bucket_range)])
                keys = keys[run_starts(keys)]
                buckets = assign_buckets(keys, n_buckets)
                yield to_blocks(buckets, part=part, run=chunk["run"].as_py(), keys=keys)

        requests = flat_map_rows(
            chunks, partition_requests, "bucket int, part string, run long, keys binary"
        )
        in_pass = F.col("bucket").between(bucket_range.start, bucket_range.stop - 1)
        entries = reduce(DataFrame.unionByName, tables).where(in_pass)
        cogrouped = requests.groupBy("bucket", "part").cogroup(
            entries.groupBy("bucket", "part")
        )
        return cogrouped.applyInArrow(
            look_up_keys, "bucket int, part string, run long, values binary"
        )

    def process_responses(chunk: Row, responses: pa.Table) -> pa.RecordBatch:
        lookups = {}
        for part, (keys, indices) in build_requests(chunk).items():
            distinct_keys, inverse = np.unique(keys, return_inverse=True)
            values = unpack_binary(
                responses["values"].filter(pc.equal(responses["part"], part)), float
            )
            lookups[part] = values.reshape(len(distinct_keys), -1).take(
                inverse[indices], axis=0
            )
        return process_chunk(chunk, lookups)

    responses = run_in_passes(n_buckets, n_passes, run_lookup_pass)
    return join_lookup_results(
        chunks, responses, process_responses, schema, min(n_passes, n_buckets)
    )
