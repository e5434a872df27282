"""String similarity joins that use blocking to avoid all-pairs comparison within a group.

Both joins assign strings to blocks and compare only within a block. An oversized block is not
truncated but split recursively on more of each string until it is small enough. Each probe is thus
compared with a bounded number of entries per block, however common a birth date or name is.
"""

import itertools
import math
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.evaluation import prevent_inlining
from cloakroom.functions.names import edit_distance, character_bitmask, trigrams
from cloakroom.operators.skew import lookup_join
from cloakroom.runtime.sizes import shuffle_partitions
from cloakroom.runtime.workspace import materialize, side_by_side

MAX_BLOCK_ENTRIES = 128

# With 24 bands of 3, two names with Jaccard similarity 0.6 share a block with 99% probability.
_BANDS = 24
_BAND_DEPTH = 3

# Sets this small can be similar without sharing three elements. They get extra, shallower bands.
_SMALL_SET = 5
_SMALL_SET_BANDS = 8

# Takes rows with a `block` and the zero-based split level; returns them assigned to finer blocks.
_SplitFunction = Callable[[DataFrame, int], DataFrame]


def edit_distance_join(
    probes: DataFrame,
    entries: DataFrame | None,
    max_distance: int,
    max_block_entries: int = MAX_BLOCK_ENTRIES,
) -> DataFrame:
    """Return all string pairs in the same `group` within `max_distance` edits. The join is exact.

    Both inputs have the columns `group` and `text`. If `entries` is None, `probes` is self-joined
    and each pair of different strings appears once. The result has one row per distinct `group`,
    `probe` and `entry`, with their `distance`.

    Each string is split into `max_distance + 1` segments, so any match contains one of them intact
    at nearly the same offset (Li, Deng, Wang and Feng, "Pass-Join", 2011). Removing that segment
    from both strings does not increase their distance, so blocks can be split recursively.
    """
    is_self_join = entries is None

    def prepare_input(rows: DataFrame) -> DataFrame:
        return (
            rows.select("group", "text")
            .distinct()
            .transform(_repartition_for_explode)
            .withColumn("letters", character_bitmask(F.col("text")))
            .select(
                F.struct("group", "text", "letters").alias("item"),
                F.xxhash64("group").alias("block"),
                F.col("text").alias("rest"),
            )
        )

    segments = range(max_distance + 1)
    # (probe length minus entry length, entry segment index, shift of that segment in the probe)
    placements = [
        (length_diff, segment, shift)
        for length_diff in range(0 if is_self_join else -max_distance, max_distance + 1)
        for segment in segments
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_distance - segment
    ]
    candidates = _blocked_pairs(
        prepare_input(probes),
        prepare_input(probes if is_self_join else entries),
        partial(_split_by_segment, placements, len(segments)),
        partial(
            _split_by_segment, [(0, segment, 0) for segment in segments], len(segments)
        ),
        max_block_entries,
    )
    probe = F.col("probe.text")
    entry = F.col("entry.text")
    # This prefilter prunes most candidates at a fraction of the cost of computing edit distance.
    differing_bits = F.bit_count(
        F.col("probe.letters").bitwiseXOR(F.col("entry.letters"))
    )
    prefilter = (differing_bits <= 2 * max_distance) & (
        F.col("probe.group") == F.col("entry.group")
    )
    if is_self_join:
        prefilter &= (F.length(probe) > F.length(entry)) | (probe > entry)
    return (
        candidates.where(prefilter)
        .select(
            "probe.group",
            probe.alias("probe"),
            entry.alias("entry"),
            edit_distance(probe, entry, max_distance).alias("distance"),
        )
        .where(F.col("distance") <= max_distance)
        .distinct()
    )


def _split_by_segment(
    placements: list[tuple[int, int, int]], n_segments: int, rows: DataFrame, level: int
) -> DataFrame:
    """Emit one row per placement, hashing its segment into `block` and removing it from `rest`."""
    structs_sql = ", ".join(f"struct{placement}" for placement in placements)
    exploded = rows.select(
        "*",
        F.length("rest").alias("length"),
        F.inline(F.expr(f"array({structs_sql})")).alias("extra", "segment", "shift"),
    )
    remainder = F.col("rest")
    segment = F.col("segment")
    entry_length = F.col("length") - F.col("extra")
    start, end = (
        F.floor(entry_length * boundary / n_segments).cast("int") + F.col("shift")
        for boundary in (segment, segment + 1)
    )
    segment_text = F.substr(remainder, start + 1, end - start)
    return exploded.where(
        (entry_length >= 0) & (start >= 0) & (end <= F.col("length"))
    ).select(
        "item",
        F.xxhash64("block", entry_length, segment, segment_text).alias("block"),
        F.concat(F.left(remainder, start), F.substr(remainder, end + 1)).alias("rest"),
        (entry_length - (end - start) >= n_segments).alias("can_split"),
    )


def nearest_by_trigrams(
    probes: DataFrame,
    entries: DataFrame,
    min_similarity: float,
    max_block_entries: int = 4 * MAX_BLOCK_ENTRIES,
) -> DataFrame:
    """Find the approximate nearest neighbor of each probe `text` by trigram Jaccard similarity.

    The result has `probe`, `entry` and their exact `similarity`. Probes with no candidate at or
    above `min_similarity` are omitted. The bands are tuned for thresholds of 0.6 and above.

    Each LSH band hashes the trigrams differently, and a string's block key is its few smallest
    hashes. Oversized blocks are split on additional hashes (Bawa, Condie and Ganesan, "LSH Forest",
    2005). Their probes are also compared with the block's shortest entry, which is the best match
    for a probe that shares only the trigrams common to all of the block's entries.
    """

    def prepare_input(rows: DataFrame) -> DataFrame:
        texts = rows.where(F.length("text") >= 3).select("text").distinct()
        n_bands = F.when(
            F.col("size") <= _SMALL_SET, _BANDS + _SMALL_SET_BANDS
        ).otherwise(_BANDS)
        return (
            _repartition_for_explode(texts)
            .withColumn("size", F.size(trigrams(F.col("text"))))
            .select(
                F.struct("size", "text").alias("item"),
                F.sequence(F.lit(1), n_bands).alias("bands"),
            )
        )

    probes = prepare_input(probes)
    candidates = _blocked_pairs(
        probes,
        prepare_input(entries),
        _split_by_band,
        _split_by_band,
        max_block_entries,
        also_least_entry=True,
    )
    sizes = F.col("probe.size"), F.col("entry.size")
    probe_grams = probes.select("item", trigrams(F.col("item.text"))).toDF(
        "probe", "grams"
    )
    shared_grams = F.filter("grams", lambda gram: F.col("entry.text").contains(gram))
    return (
        candidates.where(F.least(*sizes) / F.greatest(*sizes) >= min_similarity)
        .repartition(shuffle_partitions(probes.sparkSession), "probe")
        .distinct()
        .join(probe_grams, "probe")
        .withColumn("n_shared", prevent_inlining(F.size(shared_grams)))
        .withColumn(
            "similarity", F.col("n_shared") / (sizes[0] + sizes[1] - F.col("n_shared"))
        )
        .where(F.col("similarity") >= min_similarity)
        .groupBy("probe")
        .agg(F.max(F.struct("similarity", "entry.text")).alias("best"))
        .select("probe.text", "best.text", "best.similarity")
        .toDF("probe", "entry", "similarity")
    )


def _split_by_band(rows: DataFrame, level: int) -> DataFrame:
    """Emit one row per band, blocked on its smallest trigram hashes (a third more per level)."""
    band = F.col("band")
    depth = math.ceil(_BAND_DEPTH * 1.33**level) - (band > _BANDS).cast("int")
    sorted_hashes = F.sort_array(
        F.transform("grams", lambda gram: F.xxhash64(band, gram))
    )
    with_grams = rows.withColumn("grams", trigrams(F.col("item.text")))
    return with_grams.withColumn("band", F.explode("bands")).select(
        "item",
        F.xxhash64(F.slice(sorted_hashes, 1, depth)).alias("block"),
        F.array(band).alias("bands"),
        (F.col("item.size") > depth).alias("can_split"),
    )


def _repartition_for_explode(texts: DataFrame) -> DataFrame:
    """Repartition before an explode, since Spark sizes tasks by input bytes, not output rows."""
    return texts.repartition(
        shuffle_partitions(texts.sparkSession), F.xxhash64(*texts.columns)
    )


def _blocked_pairs(
    probes: DataFrame,
    entries: DataFrame,
    split_probes: _SplitFunction,
    split_entries: _SplitFunction,
    max_block_entries: int,
    also_least_entry: bool = False,
) -> DataFrame:
    """Return (`probe`, `entry`) pairs of items that share a block, splitting oversized blocks."""
    spark = probes.sparkSession
    pairs = []
    for level in itertools.count():
        # Splitting multiplies the row count, which the optimizer only sees after materialization.
        probes, entries = side_by_side(
            spark,
            partial(materialize, split_probes(probes, level)),
            partial(materialize, split_entries(entries, level)),
        )
        oversized = materialize(
            entries.groupBy("block")
            .agg(
                F.count("*").alias("n_entries"),
                F.bool_or("can_split").alias("can_split"),
            )
            .where((F.col("n_entries") > max_block_entries) & F.col("can_split"))
            .select("block")
        )
        if oversized.isEmpty():
            pairs.append(_join_on_block(probes, entries))
            break

        ready_entries = lookup_join(entries, oversized, ["block"], "left_anti").select(
            "block", "item"
        )
        pending_probes, entries = side_by_side(
            spark,
            partial(_filter_to_blocks, probes, oversized),
            partial(_filter_to_blocks, entries, oversized),
        )
        if also_least_entry:
            ready_entries = ready_entries.union(
                entries.groupBy("block").agg(F.min("item"))
            )
        pairs.append(_join_on_block(probes, ready_entries))
        probes = pending_probes
        if probes.isEmpty():
            break
    return reduce(DataFrame.union, pairs)


def _filter_to_blocks(rows: DataFrame, blocks: DataFrame) -> DataFrame:
    return materialize(lookup_join(rows, blocks, ["block"], "left_semi").distinct())


def _join_on_block(probes: DataFrame, entries: DataFrame) -> DataFrame:
    return lookup_join(
        probes.select("block", F.col("item").alias("probe")),
        entries.select("block", F.col("item").alias("entry")),
        ["block"],
        "inner",
    ).drop("block")
