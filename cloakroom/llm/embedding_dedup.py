"""Exact cosine similarity self-join on embeddings, using the pigeonhole principle on subspaces.

Unit vectors with a cosine similarity of at least `t` have a squared distance of at most `2 - 2t`.
If the coordinates are split into blocks, at least one block contributes no more than its
proportional share of that bound. A range join per block therefore finds every matching pair, and
the union of these candidates is verified exactly.

A random rotation first balances the variance across blocks. Each block is partitioned into a grid.
A vector is assigned to one home cell and replicated to the cells within range that have a higher
ID. Skewed cells are split into parts, and pairs of parts are compared in tiles of bounded size.

The result is exact, but the cost depends on the data: for vectors distributed uniformly on the
sphere, a fixed fraction of all pairs (0.6% with the defaults in 64 dimensions) is within range in
some block and must be verified.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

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
    deduplicate_by_fingerprint,
    split_tile,
    make_tile_key,
)
from cloakroom.llm.support.words import lengths_to_offsets, joined_hash
from cloakroom.operators.skew import lookup_join

# Rotated coordinates are quantized to multiples of 1/1024. Their sums of squares are then exact
# in single precision, so all tasks agree on which blocks of a pair are within range.
_GRID_RESOLUTION = 1024

_ROWS_PER_MATMUL = 32
_PAIRS_PER_CHECK = 4096

_PLACEMENT_SCHEMA = (
    "point binary, cells array<struct<block long, cell long, is_home boolean>>"
)


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    block_size: int = 8,
    part_size: int = 16_384,
) -> DataFrame:
    """Cluster rows of `vec_id` and `embedding`, adding `n_links`, `component_id` and `kept`.

    Two rows are linked if their cosine similarity, in double precision, is at least `threshold`.
    `component_id` is the minimum `vec_id` in the connected component, and `kept` is true for the
    rows with that `vec_id`.

    Null, empty and zero vectors, and vectors with a null or non-finite element, have no links.
    Vectors of different lengths are never linked. Duplicate rows are linked to each other. A null
    `vec_id` is never the minimum. Other columns are preserved unless an output column has the same
    name. Empty input produces empty output.
    """
    key = F.when(_is_valid_vector(F.col("embedding")), fingerprint(F.col("embedding")))
    n_halvings = math.ceil(math.log2(max(embeddings.count() / part_size, 1)))
    subspaces = _Subspaces(threshold, block_size, n_halvings)

    def assign_cells(vectors: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(vectors).to_numpy()
        groups = [np.flatnonzero(lengths == length) for length in np.unique(lengths)]
        placements = [
            subspaces.place(_normalize_vectors(vectors.take(rows))) for rows in groups
        ]
        return pa.concat_arrays(placements).take(np.argsort(np.concatenate(groups)))

    def compute_clusters() -> DataFrame:
        rows = embeddings.select("vec_id", key, "embedding").toDF(
            "id", "fingerprint", "content"
        )
        items = deduplicate_by_fingerprint(rows.dropna(subset="fingerprint"))
        with_cells = items.withColumn(
            "placed", F.arrow_udf(assign_cells, _PLACEMENT_SCHEMA)("content")
        )
        items = stored(with_cells.select(*items.columns, "placed.*"))
        tiles = _assign_tiles(items, part_size).groupBy("block", "cell", "tile")
        return assign_clusters(
            items,
            tiles.applyInArrow(lambda tile: subspaces.join(tile), LINK_COUNT_SCHEMA),
        )

    clusters = materialize_step(embeddings.sparkSession, compute_clusters)
    rows = select_with_original_row(embeddings, "vec_id", key.alias("fingerprint"))
    component_id = F.coalesce("class_id", "vec_id")
    output_columns = {
        "n_links": F.zeroifnull("n_links"),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(F.col("vec_id")),
    }
    return restored(
        lookup_join(rows, clusters, ["fingerprint"]).withColumns(output_columns),
        *output_columns,
    )


@dataclass(frozen=True)
class _Subspaces:
    """Grid index for per-block range joins, with about `2**n_halvings` cells per block."""

    threshold: float
    block_size: int
    n_halvings: int

    def place(self, vectors: np.ndarray) -> pa.StructArray:
        """Return each vector's rotated `point` and its home and replica `cells`."""
        n_blocks = math.ceil(vectors.shape[1] / self.block_size)
        shape = n_blocks * self.block_size, vectors.shape[1]
        rotation, _ = np.linalg.qr(np.random.RandomState(0).normal(size=shape))
        points = np.rint(vectors @ rotation.T * _GRID_RESOLUTION).astype(np.int16)
        points = points.reshape(len(vectors), n_blocks, self.block_size)

        block_cells = [
            self._cells_in_range(points, block, shape[1]) for block in range(n_blocks)
        ]
        rows, *fields = map(np.concatenate, zip(*block_cells))
        cells = pa.StructArray.from_arrays(fields, ["block", "cell", "is_home"])
        cell_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows)), cells.take(np.argsort(rows))
        )
        return pa.StructArray.from_arrays(
            [pack_binary(points, np.arange(len(points) + 1)), cell_lists],
            ["point", "cells"],
        )

    def join(self, tile: pa.Table) -> pa.Table:
        """Count a tile's links. A pair within range in several blocks counts only in the first."""
        block = tile["block"][0].as_py()
        accumulator = LinkAccumulator(tile)
        points = unpack_binary(tile["point"], np.int16).reshape(
            len(tile), -1, self.block_size
        )
        points = points.astype(np.float32)
        vectors = _normalize_vectors(tile["content"].combine_chunks())
        max_sq_distance = self._budget(points.shape[1])
        for left, right in _pairs_in_range(
            points[:, block], *split_tile(tile), max_sq_distance
        ):
            cosines = np.einsum(
                "ij,ij->i", vectors.take(left, axis=0), vectors.take(right, axis=0)
            )
            left = left[cosines >= self.threshold]
            right = right[cosines >= self.threshold]
            prev_sq_distances = np.square(
                points[left, :block] - points[right, :block]
            ).sum(axis=2)
            is_new = (prev_sq_distances > max_sq_distance).all(axis=1)
            accumulator.add(left[is_new], right[is_new])
        return accumulator.to_table()

    def _budget(self, n_blocks: int) -> int:
        """Return the maximum squared distance per block, allowing for worst-case rounding error."""
        radius = math.sqrt((2 - 2 * self.threshold) / n_blocks) * _GRID_RESOLUTION
        return math.ceil((radius + math.sqrt(self.block_size)) ** 2)

    def _cells_in_range(
        self, points: np.ndarray, block: int, n_dims: int
    ) -> list[np.ndarray]:
        """Return arrays of row index, block, cell ID and home flag. Cell IDs depend on `n_dims`."""
        n_rows, n_blocks, _ = points.shape
        distribution = NormalDist(
            0, _GRID_RESOLUTION / math.sqrt(n_blocks * self.block_size)
        )
        rows = np.arange(n_rows)
        sq_distances = np.zeros(n_rows)
        home_cells = cells = np.full(n_rows, n_dims, np.uint64)
        for axis in range(min(self.n_halvings, self.block_size)):
            n_bins = 2 ** len(range(axis, self.n_halvings, self.block_size))
            quantiles = [distribution.inv_cdf(i / n_bins) for i in range(1, n_bins)]
            edges = np.array([-np.inf, *quantiles, np.inf])
            values = points[:, block, axis]
            home_cells = joined_hash(
                home_cells, np.searchsorted(quantiles, values).astype(np.uint64)
            )
            deltas = values[rows, None] - np.clip(
                values[rows, None], edges[:-1], edges[1:]
            )
            bin_sq_distances = sq_distances[:, None] + deltas**2
            in_range, bins = np.nonzero(bin_sq_distances <= self._budget(n_blocks))
            rows = rows[in_range]
            sq_distances = bin_sq_distances[in_range, bins]
            cells = joined_hash(cells[in_range], bins.astype(np.uint64))
        rows, cells = rows[cells >= home_cells[rows]], cells[cells >= home_cells[rows]]
        return [
            rows,
            np.full(len(rows), block),
            cells.view(np.int64),
            cells == home_cells[rows],
        ]


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def _normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _assign_tiles(items: DataFrame, part_size: int) -> DataFrame:
    """Return one row per item and tile, covering all pairs in a cell except replica-replica."""
    cell_key = ["block", "cell"]
    is_home = F.col("is_home")
    placements = items.select("item", "n_copies", "content", "point", F.inline("cells"))
    part_counts = placements.groupBy(*cell_key).agg(
        F.ceil(F.count_if(is_home) / part_size).alias("home_parts"),
        F.ceil(F.count_if(~is_home) / part_size).alias("visiting_parts"),
    )
    home_parts = F.col("home_parts")
    replica_parts = F.col("visiting_parts")
    item_hash = F.xxhash64("item")
    part = F.when(is_home, F.pmod(item_hash, home_parts)).otherwise(
        home_parts + F.pmod(item_hash, replica_parts)
    )
    n_paired_parts = F.when(is_home, home_parts + replica_parts).otherwise(home_parts)
    own_part = F.col("part")
    other_part = F.col("other")
    return (
        lookup_join(
            placements, stored(part_counts.where(home_parts > 0)), cell_key, "inner"
        )
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_parts - 1)))
        .withColumns(
            {
                "tile": make_tile_key(own_part, other_part),
                "is_left": own_part <= other_part,
            }
        )
        .select(*cell_key, "tile", "is_left", "item", "n_copies", "content", "point")
    )


def _pairs_in_range(
    points: np.ndarray,
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    is_diagonal: bool,
    max_sq_distance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Range join two sets of rows, yielding batches of index pairs.

    With one extra coordinate, `|a - b|**2 <= max_sq_distance` becomes a bound on a matrix product.
    """
    sq_norms = np.square(points).sum(axis=1, keepdims=True)
    left_matrix = np.hstack([2 * points, -np.ones_like(sq_norms)])
    right_matrix = np.hstack([points, sq_norms])[right_rows]
    for left_offset in range(0, len(left_rows), _ROWS_PER_MATMUL):
        rows = left_rows[left_offset : left_offset + _ROWS_PER_MATMUL]
        right_offset = left_offset if is_diagonal else 0
        in_range = (
            left_matrix[rows] @ right_matrix[right_offset:].T
            >= sq_norms[rows] - max_sq_distance
        )
        left, right = np.unravel_index(np.flatnonzero(in_range), in_range.shape)
        left = rows[left]
        right = right_rows[right + right_offset]
        if is_diagonal:
            left, right = left[left < right], right[left < right]
        for start in range(0, len(left), _PAIRS_PER_CHECK):
            yield left[start : start + _PAIRS_PER_CHECK], right[
                start : start + _PAIRS_PER_CHECK
            ]
