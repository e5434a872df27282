"""Clustering of similar items without materializing the matching pairs (links).

Identical rows are deduplicated into one weighted item. Items are compared in tiles of bounded size.
Each tile emits only per-item link counts and a spanning forest, so a group of `n` near-duplicates
produces `n` rows per tile instead of `n * n`.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.llm.support.frames import stored
from cloakroom.operators.components import connected_components
from cloakroom.operators.skew import lookup_join

LINK_COUNT_SCHEMA = "item long, n_links long, root long"


def deduplicate_by_fingerprint(df: DataFrame) -> DataFrame:
    """Deduplicate rows (`id`, `fingerprint`, `content`) by fingerprint and assign `item` IDs.

    The IDs are nondeterministic, so the result must be materialized before use.
    """
    items = df.groupBy("fingerprint").agg(
        F.count("*").alias("n_copies"),
        F.min("id").alias("first_id"),
        F.first("content").alias("content"),
    )
    return items.withColumn("item", F.monotonically_increasing_id())


def make_tile_key(part_a: Column, part_b: Column) -> Column:
    """Build an order-independent tile key for a pair of partitions."""
    return F.struct(
        F.least(part_a, part_b).alias("left"), F.greatest(part_a, part_b).alias("right")
    )


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, bool]:
    """Return a tile's left and right row indices, by `is_left`, and whether it is a self-join."""
    is_left = tile["is_left"].to_numpy()
    left, right = tile["tile"][0].values()
    if left == right:
        return np.flatnonzero(is_left), np.flatnonzero(is_left), True
    return np.flatnonzero(is_left), np.flatnonzero(~is_left), False


class LinkAccumulator:
    """Tracks link counts and a union-find forest for the items in one tile."""

    def __init__(self, tile: pa.Table):
        self._items = tile["item"].to_numpy()
        self._n_copies = tile["n_copies"].to_numpy()
        self._n_links = np.zeros(len(tile), np.int64)
        self._root = np.arange(len(tile))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Record links between the given row indices. Each pair must be added at most once."""
        np.add.at(self._n_links, left, self._n_copies[right])
        np.add.at(self._n_links, right, self._n_copies[left])
        root = self._root
        while (roots_differ := root[left] != root[right]).any():
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != root[root]).any():
                root[:] = root[root]

    def to_table(self) -> pa.Table:
        columns = {
            "item": self._items,
            "n_links": self._n_links,
            "root": self._items[self._root],
        }
        return pa.table(columns).filter(self._n_links > 0)


def find_components(link_counts: DataFrame) -> DataFrame:
    """Map each linked `item` to its connected `component`, identified by one of its items."""
    forest = link_counts.where(F.col("item") != F.col("root"))
    labels = connected_components(
        forest.selectExpr("string(item)", "string(root)"), keep=stored
    )
    return labels.selectExpr("bigint(node) AS item", "bigint(component) AS component")


def assign_clusters(items: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return `first_id`, per-copy `n_links`, `class_id` and `leads` for each `fingerprint`.

    A cluster is a connected component, and `class_id` is its minimum ID. `leads` is true for
    exactly one item per cluster: the representative that holds that ID.
    """
    link_counts = stored(link_counts)
    link_totals = link_counts.groupBy("item").agg(F.sum("n_links").alias("to_others"))
    members = stored(
        items.join(find_components(link_counts), "item", "left")
        .join(link_totals, "item", "left")
        .select(
            "fingerprint",
            "first_id",
            (F.col("n_copies") - 1 + F.zeroifnull("to_others")).alias("n_links"),
            F.coalesce("component", "item").alias("component"),
        )
    )
    sort_key = F.struct(F.col("first_id").isNull(), "first_id", "fingerprint")
    representatives = members.groupBy("component").agg(F.min(sort_key).alias("leader"))
    return lookup_join(members, representatives, ["component"]).select(
        "fingerprint",
        "first_id",
        "n_links",
        F.col("leader.first_id").alias("class_id"),
        (F.col("leader.fingerprint") == F.col("fingerprint")).alias("leads"),
    )
