"""Jaccard similarity self-join on word shingles, with Bayesian candidate pruning.

1. Exact duplicates are collapsed into one item. Items that share a band of their MinHash signature
   are candidates.
2. Candidates are partitioned into parts of bounded size, and two parts are compared in a tile if
   they share a band. This spreads a skewed band over many tiles and never materializes pairs as
   rows.
3. Each tile compares its candidates' signatures a few hashes at a time, and prunes a pair once its
   probability of reaching the threshold falls below the tolerance.
4. Texts are fetched only for the remaining pairs, and their similarity is computed exactly.

Counting the links among `n` near-duplicates takes `n * n` comparisons, but finding their cluster
does not. For deduplication, a skewed group is first compared against one of its parts, and texts
connected by that pass are not compared with each other again.

See Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search"
(2012).
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.llm.banding import (
    partition_candidates,
    pair_parts_across_components,
    pair_parts_by_band,
    pair_parts_with_first,
)
from cloakroom.llm.minhash import (
    N_HASHES,
    Shingles,
    choose_band_width,
    prune_candidates,
    build_pruning_schedule,
)
from cloakroom.llm.support.blocks import pack_binary, unpack_binary
from cloakroom.llm.support.frames import (
    select_with_original_row,
    fingerprint,
    restored,
    stored,
    materialize_step,
)
from cloakroom.llm.support.links import (
    LINK_COUNT_SCHEMA,
    LinkAccumulator,
    assign_clusters,
    find_components,
    deduplicate_by_fingerprint,
    split_tile,
    make_tile_key,
)
from cloakroom.llm.support.words import joined_hash, make_text_udf
from cloakroom.operators.membership import (
    compute_block_count,
    build_bloom_filter,
    with_membership,
)
from cloakroom.operators.skew import lookup_join

# Up to this many parts, an all-pairs comparison is cheaper than an extra pass to connect them.
_MAX_PARTS_WITHOUT_SKEW = 8

_ROWS_PER_COMPARISON = 128

# Caps the broadcast Bloom filter on IDs at 32 MB.
_MAX_FILTER_BLOCKS = 2**20


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria and search settings for the similarity join.

    Pairs below `threshold` are never linked. Banding misses a pair at the threshold with
    probability at most `tolerance`, and pruning drops a pair once its match probability is below
    `tolerance`. Each part holds about `part_size` texts.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-5
    part_size: int = 1024


def jaccard_join(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_links` (the number of other similar rows) and `class_id` to each document.

    A cluster is a connected component of linked rows. Its `class_id` is its minimum `doc_id`, or
    null if all IDs are null. Identical texts are always linked, including duplicate rows. A text
    shorter than a shingle becomes one shingle, and long texts are not truncated. A text with no
    words matches only identical texts, and null text is treated as empty. Other columns are
    preserved unless an output column has the same name. Empty input produces empty output.
    """
    clusters = _cluster_texts(documents, config, counts_links=True).drop(
        "first_id", "leads"
    )
    rows = select_with_original_row(
        documents, fingerprint(F.col("text")).alias("fingerprint")
    )
    return restored(lookup_join(rows, clusters, ["fingerprint"]), "class_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row with the minimum `doc_id` from each `jaccard_join` cluster.

    Ties on ID are broken by the smaller SHA-256 of the text. The cost for a large group of
    near-duplicates is linear in its size.
    """
    representatives = _cluster_texts(documents, config, counts_links=False).where(
        "leads"
    )
    return restored(
        _select_representatives(
            select_with_original_row(documents, _dedup_key()), representatives
        )
    )


def _cluster_texts(
    documents: DataFrame, config: SimilarityConfig, counts_links: bool
) -> DataFrame:
    """Run `assign_clusters` on the distinct texts. `n_links` is valid only with `counts_links`."""
    band_width = choose_band_width(config.threshold, config.tolerance)
    schedule = build_pruning_schedule(config.threshold, config.tolerance)

    def compute_signatures(texts: pa.Array) -> pa.StructArray:
        shingles = Shingles.of(texts, config.shingle_words)
        signatures = pack_binary(shingles.signatures(), np.arange(len(texts) + 1))
        return pa.StructArray.from_arrays(
            [signatures, np.diff(shingles.bounds)], ["signature", "n_shingles"]
        )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        is_paired = np.zeros(len(tile), bool)
        is_paired[np.concatenate(_find_candidate_pairs(tile, band_width, schedule))] = (
            True
        )
        return tile.filter(is_paired)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        left, right = _find_candidate_pairs(tile, band_width, schedule)
        shingles = Shingles.of(tile["text"].combine_chunks(), config.shingle_words)
        is_link = shingles.jaccard(left, right) >= config.threshold
        accumulator = LinkAccumulator(tile)
        accumulator.add(left[is_link], right[is_link])
        return accumulator.to_table()

    def find_links(items: DataFrame, part_pairs: DataFrame) -> DataFrame:
        tile_rows = _assign_tiles(items, part_pairs)
        candidate_rows = stored(
            tile_rows.groupBy("tile").applyInArrow(filter_candidates, tile_rows.schema)
        )
        candidate_items = stored(
            items.drop("signature").join(candidate_rows, "item", "left_semi")
        )
        prefiltered = _prefilter_by_id(
            documents.select("doc_id", "text"), candidate_items
        )
        texts = _select_representatives(
            prefiltered.select("text", _dedup_key()), candidate_items, "item"
        )
        tiles = candidate_rows.join(texts.select("item", "text"), "item").groupBy(
            "tile"
        )
        return tiles.applyInArrow(verify_candidates, LINK_COUNT_SCHEMA)

    def compute_clusters() -> DataFrame:
        with_signatures = documents.select(
            F.col("doc_id").alias("id"),
            fingerprint(F.col("text")).alias("fingerprint"),
            make_text_udf(compute_signatures, "signature binary, n_shingles long")(
                "text"
            ).alias("content"),
        )
        items = stored(
            deduplicate_by_fingerprint(with_signatures)
            .select("*", "content.*")
            .drop("content")
        )
        candidates = partition_candidates(items, band_width, config.part_size)
        skewed = candidates.where(F.col("n_parts") > _MAX_PARTS_WITHOUT_SKEW)
        if counts_links or skewed.isEmpty():
            return assign_clusters(
                items, find_links(items, pair_parts_by_band(candidates))
            )
        initial_links = stored(find_links(items, pair_parts_with_first(skewed)))
        remaining_pairs = pair_parts_across_components(
            candidates, find_components(initial_links), config.part_size
        )
        return assign_clusters(
            items, initial_links.union(find_links(items, remaining_pairs))
        )

    return materialize_step(documents.sparkSession, compute_clusters)


def _dedup_key() -> Column:
    text_fingerprint = fingerprint(F.col("text")).alias("fingerprint")
    return F.struct(text_fingerprint, F.col("doc_id").alias("first_id")).alias("copy")


def _prefilter_by_id(documents: DataFrame, items: DataFrame) -> DataFrame:
    """Filter documents with a Bloom filter on the items' `first_id` to avoid shuffling the rest.

    A few false positives pass. The filter reaches its size cap at 16 million items, beyond which
    the false positive rate increases.
    """
    n_blocks = min(compute_block_count(items.count()), _MAX_FILTER_BLOCKS)
    bloom = stored(build_bloom_filter(items, ["first_id"], n_blocks).repartition(1))
    return with_membership(documents, ["doc_id"], F.broadcast(bloom), "likely").where(
        "likely"
    )


def _select_representatives(
    rows: DataFrame, items: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per item, matched on text fingerprint and `first_id`."""
    item_keys = items.select(
        F.struct("fingerprint", "first_id").alias("copy"), *columns
    )
    return lookup_join(rows, item_keys, ["copy"], "inner").dropDuplicates(["copy"])


def _assign_tiles(items: DataFrame, part_pairs: DataFrame) -> DataFrame:
    """Return one row for each item and each `tile` that its part belongs to."""
    own_part = F.col("part")
    other_part = F.col("other")
    return part_pairs.join(
        items.select("item", "n_copies", "signature"), "item"
    ).select(
        make_tile_key(own_part, other_part).alias("tile"),
        (own_part <= other_part).alias("is_left"),
        "item",
        "n_copies",
        "signature",
    )


def _find_candidate_pairs(
    tile: pa.Table, band_width: int, schedule: dict[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs in a tile that share a band and are not pruned."""
    signatures = unpack_binary(tile["signature"], np.uint16).reshape(-1, N_HASHES)
    by_band = signatures[:, : N_HASHES // band_width * band_width].reshape(
        len(tile), -1, band_width
    )
    band_hashes = reduce(joined_hash, np.moveaxis(by_band.astype(np.uint64), 2, 0))
    left_rows, right_rows, is_diagonal = split_tile(tile)
    pairs = [np.zeros((2, 0), np.int64)]
    for start in range(0, len(left_rows), _ROWS_PER_COMPARISON):
        rows = left_rows[start : start + _ROWS_PER_COMPARISON]
        is_candidate = (band_hashes[rows, None] == band_hashes[right_rows]).any(axis=2)
        if is_diagonal:
            is_candidate &= rows[:, None] < right_rows
        left, right = np.nonzero(is_candidate)
        pairs.append(
            prune_candidates(signatures, rows[left], right_rows[right], schedule)
        )
    return tuple(np.concatenate(pairs, axis=1))
