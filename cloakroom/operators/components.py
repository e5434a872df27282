"""Connected components by iterative graph contraction.

Each iteration range-partitions the edges by node into tasks of bounded size. Each task finds its
local components, each node is labeled with its local component's representative, and only edges
between labels that share a node go on to the next iteration. Representatives are chosen at random,
so each iteration removes a constant fraction of the nodes regardless of graph diameter (Lacki,
Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions", 2018). Small
components converge in the first iteration.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.operators.skew import lookup_join
from cloakroom.runtime.sizes import core_count
from cloakroom.runtime.workspace import materialize

EDGES_PER_TASK = 1_000_000

# Minimum partition size after the first iteration, since fewer tasks need fewer iterations.
_MIN_EDGES_PER_TASK = 10_000


def connected_components(
    edges: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Label each `node` of an undirected graph with its `component`, a representative node.

    `edges` has two non-null string columns. Self-loops and duplicate edges are allowed. `keep`
    materializes each iteration's intermediate results.
    """
    n_cores = core_count(edges.sparkSession)
    # A node appears at most once per task, which bounds the window partition size.
    node_window = Window.partitionBy("node").orderBy(F.desc("is_home"), "piece")
    edges = keep(edges.toDF("a", "b").distinct())
    levels: list[DataFrame] = []
    while n_edges := edges.count():
        min_tasks = (
            min(math.ceil(n_edges / _MIN_EDGES_PER_TASK), n_cores)
            if levels
            else n_cores
        )
        n_tasks = max(math.ceil(n_edges / edges_per_task), min_tasks)
        local_labels = keep(
            _find_local_components(edges, n_tasks, seed=len(levels))
            .withColumn("component", F.first("piece").over(node_window))
            .withColumn("rank", F.row_number().over(node_window))
        )
        levels.append(
            local_labels.where(F.col("rank") == 1).select("node", "component")
        )
        endpoints = F.col("component"), F.col("piece")
        edges = keep(
            local_labels.where(endpoints[0] != endpoints[1])
            .select(F.least(*endpoints).alias("a"), F.greatest(*endpoints).alias("b"))
            .distinct()
        )

    labels = levels.pop() if levels else edges.toDF("node", "component")
    for level in reversed(levels):
        relabeled = lookup_join(
            level, labels.toDF("component", "merged_into"), ["component"]
        )
        labels = keep(
            relabeled.select(
                "node", F.coalesce("merged_into", "component").alias("component")
            )
        )
    return labels


def _find_local_components(edges: DataFrame, n_tasks: int, seed: int) -> DataFrame:
    """Find the components within each partition, returning one row per partition and node.

    `piece` is the local component's representative. `is_home` is true if the node is the source
    of an edge in that partition.
    """

    # Nested so that it is serialized with the task and executors don't need this package.
    def union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (batch_list := list(batches)):
            return
        table = pa.Table.from_batches(batch_list)

        # Index the nodes in order of their random priority.
        endpoints = pa.chunked_array(
            table["a"].chunks + table["b"].chunks
        ).combine_chunks()
        encoded = endpoints.dictionary_encode()
        codes = encoded.indices.to_numpy()
        priority = np.empty(len(encoded.dictionary), dtype=np.int64)
        priority[codes] = np.concatenate(
            [table["a_luck"].to_numpy(), table["b_luck"].to_numpy()]
        )
        priority_order = np.argsort(priority)
        nodes = encoded.dictionary.take(priority_order)
        src, dst = np.split(np.argsort(priority_order)[codes], 2)

        is_source = np.zeros(len(nodes), dtype=bool)
        is_source[src] = True

        # Link each root to its smallest adjacent root until no edge spans two roots.
        root = np.arange(len(nodes))
        while (spans_roots := root[src] != root[dst]).any():
            src = root[src[spans_roots]]
            dst = root[dst[spans_roots]]
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch(
            {"node": nodes, "piece": nodes.take(root), "is_home": is_source}
        )

    symmetric_edges = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b")
    )
    # Range partitioning colocates a typical node's edges and splits a high-degree node's edges
    # across tasks.
    return (
        symmetric_edges.repartitionByRange(n_tasks, "a", "b")
        .select(
            "a",
            "b",
            *[F.xxhash64(F.lit(seed), col).alias(f"{col}_luck") for col in "ab"],
        )
        .mapInArrow(union_find, "node string, piece string, is_home boolean")
    )
