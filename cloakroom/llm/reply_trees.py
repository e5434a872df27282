"""Select conversations from reply trees using only built-in functions.

Ancestors are resolved by pointer jumping, so a tree of depth `d` takes log2(d) self-joins. These
joins carry only IDs and running totals. Paths are expanded into messages only after selection, and
the message text is joined last.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cloakroom.llm.chat_template import format_turns
from cloakroom.llm.support.frames import stored
from cloakroom.operators.skew import lookup_join


def to_reply_chains(conversations: DataFrame) -> DataFrame:
    """Convert `conv_id`, `turn`, `role`, `text` rows to messages that reply to the previous turn.

    Null turns sort last, and ties are broken by role and text. Duplicate rows stay separate turns.
    """
    sort_keys = map(F.asc_nulls_last, ("turn", "role", "text"))
    turn_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_keys))
    return conversations.select(
        "conv_id",
        turn_number.alias("message_id"),
        F.nullifzero(turn_number - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def format_best_branches(messages: DataFrame, n_branches: int = 1) -> DataFrame:
    """Format the top `n_branches` root-to-leaf paths per `conv_id` as separate conversations.

    `messages` has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Branches are
    ranked by highest mean score, then longest path, then lowest leaf ID. The result has `conv_id`,
    `rank`, `leaf_id`, `branch_score` and the output columns of `format_turns`.

    Messages with a null or missing parent are roots. Messages in or descended from a cycle are
    excluded. Null scores are treated as 0. Null is a valid `conv_id` or `message_id`, and rows are
    deduplicated on these two IDs, keeping the highest score. Null roles and texts are treated as
    empty, and long texts are not truncated. Other columns are ignored. Empty input returns an empty
    result.
    """
    content = F.struct(
        F.zeroifnull("score").alias("score"), "parent_id", "role", "text"
    )
    nodes = stored(
        # Wrap the IDs in a struct to make the join key null-safe.
        messages.groupBy(F.struct("conv_id", "message_id").alias("node"))
        .agg(F.max(content).alias("content"))
        .select("node", "content.*")
    )
    parent_key = F.struct("node.conv_id", F.col("parent_id").alias("message_id"))
    edges = nodes.select(
        "node",
        F.when(F.col("parent_id").isNotNull(), parent_key).alias("ancestor"),
        F.lit(1).cast("long").alias("length"),
        F.col("score").cast("double").alias("total"),
    )
    paths, ancestor_tables = _aggregate_root_paths(edges)

    parents = edges.select(F.col("ancestor").alias("node")).distinct()
    branch_score = F.col("total") / F.col("length")
    rank_window = Window.partitionBy("node.conv_id").orderBy(
        branch_score.desc(), F.desc("length"), "node.message_id"
    )
    top_leaves = (
        paths.join(parents, "node", "left_anti")
        .select(
            "node",
            "node.conv_id",
            F.row_number().over(rank_window).alias("rank"),
            F.col("node.message_id").alias("leaf_id"),
            branch_score.alias("branch_score"),
        )
        .where(F.col("rank") <= n_branches)
    )
    turns = _expand_ancestors(top_leaves, ancestor_tables).join(
        nodes.select("node", "role", "text"), "node"
    )
    return format_turns(
        turns, ["conv_id", "rank", "leaf_id", "branch_score"], -F.col("height")
    )


def _aggregate_root_paths(paths: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each node's root path `length` and score `total`, plus the 2**k-th ancestor tables."""
    is_unresolved = F.col("ancestor").isNotNull()
    ancestor_tables, prev_n_unresolved = [], None
    # If an iteration resolves no paths to a root, all remaining paths lead into cycles.
    while (n_unresolved := paths.where(is_unresolved).count()) not in (
        0,
        prev_n_unresolved,
    ):
        ancestor_tables.append(paths.where(is_unresolved).select("node", "ancestor"))
        ancestor_paths = paths.toDF(
            "ancestor", "further", "length_above", "total_above"
        )
        extended_paths = lookup_join(
            paths.where(is_unresolved), ancestor_paths, ["ancestor"]
        ).select(
            "node",
            F.col("further").alias("ancestor"),
            (F.col("length") + F.zeroifnull("length_above")).alias("length"),
            (F.col("total") + F.zeroifnull("total_above")).alias("total"),
        )
        paths = stored(extended_paths.unionByName(paths.where(~is_unresolved)))
        prev_n_unresolved = n_unresolved
    return paths.where(~is_unresolved), ancestor_tables


def _expand_ancestors(leaves: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Return one row per `node` on each leaf's root path, with its `height` above the leaf."""
    path_nodes = leaves.withColumn("height", F.lit(0).cast("long"))
    passthrough_cols = [name for name in leaves.columns if name != "node"]
    for level, ancestor_table in reversed(list(enumerate(ancestor_tables))):
        current = F.struct("node", "height")
        ancestor = F.struct(
            F.col("ancestor").alias("node"),
            (F.col("height") + 2**level).alias("height"),
        )
        expanded = F.when(F.col("ancestor").isNull(), F.array(current)).otherwise(
            F.array(current, ancestor)
        )
        path_nodes = path_nodes.join(ancestor_table, "node", "left").select(
            *passthrough_cols, F.inline(expanded)
        )
    return path_nodes
