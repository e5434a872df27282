"""Test the generic operators against brute-force reference implementations.

Size thresholds are set low enough to force the operators to split their input.
"""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cloakroom.operators.asof import as_of_join
from cloakroom.operators.components import connected_components
from cloakroom.operators.latest import latest_per_key
from cloakroom.operators.running import (
    RunningAggregate,
    rows_before,
    with_running_aggregates,
)
from cloakroom.operators.similarity import edit_distance_join, nearest_by_trigrams
from cloakroom.operators.skew import frequent_values, lookup_join
from tests.brute_force import levenshtein, trigram_similarity
from tests.support import create_df, collect_as_map, collect_row_counts, settings


@pytest.fixture
def draw():
    return random.Random(11)


@pytest.fixture
def sixteen_tasks(spark):
    with settings(
        spark, {"spark.sql.shuffle.partitions": 16, "spark.sql.adaptive.enabled": False}
    ):
        yield


def generate_skewed_key(rng):
    return rng.choice(["hot", "hot", "hot", None, f"key {rng.randrange(30)}"])


def get_largest_task_share(df):
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


@pytest.mark.parametrize("min_slice_rows", [5, 10_000])
def test_running_aggregates(spark, draw, min_slice_rows):
    rows = [
        (generate_skewed_key(draw), draw.randrange(9), i, draw.choice([None, i % 7]))
        for i in range(300)
    ]
    aggregates = {
        "n_before": rows_before(),
        "sum_after": RunningAggregate("sum", F.col("value"), "after"),
        "max_before": RunningAggregate("max", F.col("value"), "before"),
        "min_after": RunningAggregate("min", F.col("value"), "after"),
    }

    def build_expected_row(row):
        before = [
            other[3] for other in rows if other[0] == row[0] and other[1:3] < row[1:3]
        ]
        after = [
            other[3] for other in rows if other[0] == row[0] and other[1:3] > row[1:3]
        ]
        non_null_before, non_null_after = (
            [v for v in values if v is not None] for values in (before, after)
        )
        return (
            *row,
            len(before),
            sum(non_null_after),
            max(non_null_before, default=None),
            min(non_null_after, default=None),
        )

    duplicated_df = create_df(
        spark, rows + rows[:40], "key string, tick int, id int, value int"
    )
    result_df = with_running_aggregates(
        duplicated_df, ["key"], ["tick", "id"], aggregates, min_slice_rows
    )
    assert collect_row_counts(result_df) == Counter(map(build_expected_row, rows))


def test_running_aggregates_spread_hot_key_across_partitions(spark, sixteen_tasks):
    df = spark.range(20_000).withColumn("key", F.greatest(F.col("id"), F.lit(15_000)))
    numbered_df = with_running_aggregates(
        df, ["key"], ["id"], {"n": rows_before()}, min_slice_rows=100
    )
    assert get_largest_task_share(numbered_df) < 0.15


def test_running_aggregates_deduplicate_repeated_rows_before_shuffle(spark, capsys):
    df = spark.range(20_000).selectExpr("greatest(id, 19990) AS id", "0 AS key")
    numbered_df = with_running_aggregates(df, ["key"], ["id"], {"n": rows_before()})
    assert collect_as_map(numbered_df.drop("key")) == {19_990 + n: n for n in range(10)}
    numbered_df.explain()
    assert "REPARTITION_BY_COL" not in capsys.readouterr().out


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_as_of_join(spark, draw, direction):
    queries = [(generate_skewed_key(draw), draw.randrange(60), i) for i in range(150)]
    events = [
        (generate_skewed_key(draw), draw.randrange(60), i, draw.choice([None, "x"]))
        for i in range(99)
    ]

    def find_expected_event(key, query_time, _):
        candidates = [event[1:] for event in events if event[0] == key]
        if direction == "backward":
            return max(
                (event for event in candidates if event[0] <= query_time),
                default=(None,) * 3,
            )
        return min(
            (event for event in candidates if event[0] >= query_time),
            default=(None,) * 3,
        )

    joined_df = as_of_join(
        create_df(spark, queries, "key string, asked int, question_id bigint"),
        create_df(
            spark, events * 2, "key string, tick int, event_id bigint, note string"
        ),
        ["key"],
        ["asked", "question_id"],
        ["tick", "event_id"],
        direction,
        min_slice_rows=10,
    )
    expected = Counter((query[2], *find_expected_event(*query)) for query in queries)
    assert collect_row_counts(joined_df.select("question_id", "event.*")) == expected


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, draw, no_broadcasts, how):
    df = create_df(
        spark,
        [(generate_skewed_key(draw), i % 90) for i in range(400)],
        "key string, n int",
    )
    entries = [("hot", 1), ("hot", 2), (None, 3), *[(f"key {i}", i) for i in range(15)]]
    lookup_df = create_df(spark, entries, "key string, value int")
    assert collect_row_counts(
        lookup_join(df, lookup_df, ["key"], how)
    ) == collect_row_counts(df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    "columns", [["key", "id"], ["key"]], ids=["distinct rows", "copies"]
)
def test_salted_join_spreads_hot_key_across_partitions(
    spark, no_broadcasts, sixteen_tasks, columns
):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id"))
    df = spark.range(0, 20_000, 1, 64).withColumn("key", key).select(*columns)
    lookup_df = spark.range(20_000).toDF("key").withColumn("value", -F.col("key"))
    assert get_largest_task_share(lookup_join(df, lookup_df, ["key"])) < 0.15


def test_latest_per_key_keeps_only_keys_with_a_matching_row(spark):
    rows = [
        ("a", 1, True),
        ("a", 2, None),
        ("b", 1, None),
        ("c", 1, False),
        (None, 3, True),
    ]
    df = create_df(spark, rows, "key string, time int, marked boolean")
    latest_df = latest_per_key(df, ["key"], ["time"], if_any=F.col("marked"))
    assert collect_row_counts(latest_df) == Counter([("a", 2, None), (None, 3, True)])


def test_frequent_values_when_cardinality_exceeds_counter_limit(spark):
    id_col = F.col("id")
    value_col = (
        F.when(id_col % 10 == 0, -1).when(id_col % 100 == 1, -2).otherwise(id_col)
    )
    counts = collect_as_map(
        frequent_values(spark.range(200_000), value_col, 0.005).drop("share")
    )
    assert counts == {
        -1: pytest.approx(20_000, abs=50),
        -2: pytest.approx(2_000, abs=50),
    }


def test_connected_components(spark, draw):
    chain_edges = list(itertools.pairwise(draw.sample(range(300), 300)))
    star_edges = [(1_000, 1_000 + i) for i in range(120)]
    random_edges = [
        (2_000 + draw.randrange(150), 2_000 + draw.randrange(150)) for _ in range(80)
    ]
    edges = [
        (str(a), str(b))
        for a, b in chain_edges + star_edges + random_edges + random_edges
    ]

    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        component = expected[a] | expected[b]
        expected |= dict.fromkeys(component, component)

    labels = collect_as_map(
        connected_components(create_df(spark, edges, "a string, b string"), 130)
    )
    assert labels.keys() == expected.keys()
    for node, members in expected.items():
        assert labels[node] in members
        assert {labels[member] for member in members} == {labels[node]}


@pytest.mark.parametrize("max_block_entries", [4, 1_000])
@pytest.mark.parametrize("is_self_join", [False, True])
def test_edit_distance_join_matches_brute_force(
    spark, draw, is_self_join, max_block_entries
):
    def generate_text_rows():
        letters = ["a", "a", "b", "é", "\U0001f308"]
        texts = [
            "".join(draw.choices(letters, k=draw.randrange(10))) for _ in range(250)
        ]
        return [(draw.choice([1, 1, 2]), text) for text in texts]

    probes = generate_text_rows()
    entries = generate_text_rows()
    expected = {
        (group, probe, entry, distance)
        for group, probe in probes
        for entry_group, entry in (probes if is_self_join else entries)
        if group == entry_group and (distance := levenshtein(probe, entry)) <= 2
        if not is_self_join or (len(probe), probe) > (len(entry), entry)
    }
    schema = "group int, text string"
    entries_df = None if is_self_join else create_df(spark, entries, schema)
    joined_df = edit_distance_join(
        create_df(spark, probes, schema), entries_df, 2, max_block_entries
    )
    assert collect_row_counts(joined_df) == Counter(expected)


def test_nearest_by_trigrams_handles_oversized_blocks(spark, draw):
    def generate_word():
        return "".join(draw.choices("abcdefghijklmnop", k=6))

    entries = [f"unknown patient {generate_word()}" for _ in range(300)]
    probes = [entry[:-1] + "z" for entry in entries[:60]]
    nearest_df = nearest_by_trigrams(
        create_df(
            spark, [(text,) for text in [*probes, "ab", "nothing alike"]], "text string"
        ),
        create_df(spark, [(text,) for text in entries], "text string"),
        min_similarity=0.6,
        max_block_entries=30,
    )
    matches = {
        probe: (entry, similarity)
        for probe, entry, similarity in collect_row_counts(nearest_df)
    }
    assert matches.keys() == set(probes)
    for probe, (entry, similarity) in matches.items():
        assert similarity == pytest.approx(trigram_similarity(probe, entry))
        assert similarity == pytest.approx(
            max(trigram_similarity(probe, e) for e in entries)
        )
