"""Synthetic documents, and the edge-case rows and columns that every operator must handle."""

import random
import re
from itertools import accumulate
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cloakroom.statements import sql_for
from tests.support import arrow_table, assert_same_table, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"

_COMMON_WORDS = {
    "en": "the of and to a in is that it for on as with was by at".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem".split(),
}
_SYLLABLES = {
    "en": "ar ble ing or st ly ed".split(),
    "de": "ung keit sch ö ei ach ver".split(),
}
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, 17)))

# Names that the operators use for their internal columns.
COLLIDING_COLUMNS = [
    "carried",
    "words",
    "fingerprint",
    "bucket",
    "run",
    "item",
    "position",
    "spans",
    "a.b",
]


def generate_text(seed, n_words, lang="en"):
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.35:
            return rng.choices(_COMMON_WORDS[lang], cum_weights=_ZIPF_CUM_WEIGHTS)[0]
        return "".join(rng.choices(_SYLLABLES[lang], k=3)) + rng.choice(
            [""] * 8 + [",", "."]
        )

    return " ".join(generate_word() for _ in range(n_words))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_DOCUMENTS = [
    (9001, None, "en"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\x0c ", "en"),
    (9004, "one", "xx"),
    (9005, " Ünï cödé 𝒳 é \x1c <|endoftext|> it's\x00\n\nİ ΟΔΟΣ a\r\na\r\n ", "de"),
    (9006, generate_text("very long", 60_000), "en"),
    (9007, generate_text("repeated row", 120), "en"),
    (9007, generate_text("repeated row", 120), "en"),
    (9007, generate_text("same ID", 120), "en"),
    (None, generate_text("no ID", 120), None),
    (None, None, None),
]


def documents(spark, rows):
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def with_colliding_columns(df, *output_columns):
    """Add map columns, which can't be hashed or sorted, whose names collide with internal ones."""
    extra_columns = [
        F.create_map(F.lit(name), F.lit(1)).alias(name)
        for name in (*COLLIDING_COLUMNS, *output_columns)
    ]
    return df.select("*", *extra_columns)


def assert_extra_columns_preserved(records):
    assert all(
        record[name] == [(name, 1)] for record in records for name in COLLIDING_COLUMNS
    )


def write_table(data_dir, table, rows, schema):
    pq.write_table(arrow_table(rows, schema), Path(data_dir, f"{table}.parquet"))
    return str(data_dir)


def read_table(data_dir, table):
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def assert_matches_sql(spark, query, data_dir, table):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
        expected = pa.table(connection.sql(sql_for(query)))
    assert_same_table(query(spark, data_dir).toArrow(), expected)


def connected_components(ids, has_edge):
    """Return each node's degree and the minimum ID in its component, by comparing all pairs."""
    nodes = range(len(ids))
    adjacency = [
        {other for other in nodes if other != node and has_edge(node, other)}
        for node in nodes
    ]
    component_ids = []
    for node in nodes:
        visited = frontier = {node}
        while (
            frontier := set().union(*(adjacency[member] for member in frontier))
            - visited
        ):
            visited = visited | frontier
        component_ids.append(
            min({ids[member] for member in visited} - {None}, default=None)
        )
    return [len(neighbors) for neighbors in adjacency], component_ids
