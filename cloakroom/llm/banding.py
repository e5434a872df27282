"""Candidate generation using locality-sensitive hashing (LSH) on MinHash signature bands.

Candidates are grouped into parts, logical partitions of bounded size. Each pairing row holds an
`item`, its `part` and an `other` part to compare it with, so text pairs are never materialized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.llm.minhash import HASH_BYTES, N_HASHES
from cloakroom.llm.support.frames import stored
from cloakroom.operators.skew import lookup_join

# Number of shingles that count as one additional text when sizing a part.
_SHINGLES_PER_TEXT = 1_000


def partition_candidates(
    items: DataFrame, hashes_per_band: int, part_size: int
) -> DataFrame:
    """Return each `item` that shares a `signature` band, with its shared `bands` and its `part`.

    Items with the same `anchor` (the minimum item in their buckets) are hashed into `n_parts`
    parts. Similar items usually have the same anchor, so a small group stays in one part.
    """
    n_bytes = hashes_per_band * HASH_BYTES
    bands = [
        F.xxhash64(F.lit(band), F.substring("signature", band * n_bytes + 1, n_bytes))
        for band in range(N_HASHES // hashes_per_band)
    ]
    item_bands = items.where(F.col("n_shingles") > 0).select(
        "item", "n_shingles", F.explode(F.array(*bands)).alias("band")
    )
    buckets = item_bands.groupBy("band").agg(
        F.min("item").alias("anchor"), F.count("*").alias("size")
    )
    buckets = stored(buckets.where(F.col("size") > 1).drop("size"))
    members = stored(lookup_join(item_bands, buckets, ["band"], "inner"))
    candidates = stored(
        members.groupBy("item").agg(
            F.min("anchor").alias("anchor"),
            (1 + F.min("n_shingles") / _SHINGLES_PER_TEXT).alias("bulk"),
            F.collect_list("band").alias("bands"),
        )
    )
    with_part_counts = lookup_join(
        candidates, _count_parts(candidates, "anchor", part_size), ["anchor"]
    )
    return with_part_counts.withColumn(
        "part", _assigned_part_id("anchor", F.col("n_parts"))
    )


def pair_parts_by_band(candidates: DataFrame) -> DataFrame:
    """Pair each item with every part it shares a band with, covering all candidate pairs."""
    item_bands = stored(
        candidates.select("item", "part", F.explode("bands").alias("band"))
    )
    parts_by_band = item_bands.groupBy("band").agg(F.collect_set("part").alias("parts"))
    return (
        lookup_join(item_bands, parts_by_band, ["band"])
        .groupBy("item", "part")
        .agg(F.array_distinct(F.flatten(F.collect_list("parts"))).alias("parts"))
        .select("item", "part", F.explode("parts").alias("other"))
    )


def pair_parts_with_first(candidates: DataFrame) -> DataFrame:
    """Pair each part with only its anchor's first part, which suffices to link near-duplicates."""
    is_first = F.col("part") == _assigned_part_id("anchor", F.lit(1))
    other_parts = _all_part_ids(
        "anchor", F.when(is_first, F.col("n_parts")).otherwise(1)
    )
    return candidates.select("item", "part", F.explode(other_parts).alias("other"))


def pair_parts_across_components(
    candidates: DataFrame, components: DataFrame, part_size: int
) -> DataFrame:
    """Pair parts as in `pair_parts_by_band`, skipping redundant pairings within large components.

    A connected `component` is large if it exceeds `part_size`. It is treated as a single part
    while bands are matched, and is split only for comparison with other parts.
    """
    labelled = stored(
        candidates.join(components, "item", "left").select(
            "item",
            "part",
            "bulk",
            "bands",
            F.coalesce("component", "item").alias("component"),
        )
    )
    large_components = stored(
        _count_parts(labelled, "component", part_size).where(F.col("n_parts") > 1)
    )
    part = F.when(F.col("n_parts").isNull(), F.col("part")).otherwise(
        F.col("component")
    )
    merged = lookup_join(labelled, large_components, ["component"]).withColumn(
        "part", part
    )

    pairings = stored(pair_parts_by_band(merged))
    for part_col, count_col in (("part", "n_own"), ("other", "n_others")):
        pairings = lookup_join(
            pairings, large_components.toDF(part_col, count_col), [part_col]
        )
    return (
        pairings.where(F.col("n_own").isNull() | (F.col("part") != F.col("other")))
        .fillna(1, ["n_own", "n_others"])
        .select(
            "item",
            _assigned_part_id("part", F.col("n_own")).alias("part"),
            F.explode(_all_part_ids("other", F.col("n_others"))).alias("other"),
        )
    )


def _count_parts(items: DataFrame, group_col: str, part_size: int) -> DataFrame:
    return items.groupBy(group_col).agg(
        F.ceil(F.sum("bulk") / part_size).alias("n_parts")
    )


def _assigned_part_id(group_col: str, n_parts: Column) -> Column:
    return F.xxhash64(group_col, F.pmod(F.xxhash64("item"), n_parts))


def _all_part_ids(group_col: str, n_parts: Column) -> Column:
    salts = F.sequence(F.lit(0).cast("long"), n_parts - 1)
    return F.transform(salts, lambda salt: F.xxhash64(group_col, salt))
