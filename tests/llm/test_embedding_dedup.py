import math
from collections import Counter

import numpy as np
import pytest

from cloakroom.llm.embedding_dedup import cluster_embeddings
from cloakroom.llm.queries import embedding_components
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_matches_sql,
    connected_components,
    with_colliding_columns,
    write_table,
)
from tests.support import create_df, collect_records

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def generate_vectors():
    """Generate clusters with pairwise cosine similarities near 0.9, one holding a third of the rows."""
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(41, 64))[[0] * 200 + [*range(1, 41)] * 10]
    vectors = (centroids + rng.normal(size=centroids.shape) / 3) * rng.uniform(
        0.1, 9, (600, 1)
    )
    arc_vectors = [
        [math.cos(step * 0.4), math.sin(step * 0.4), 0.0] for step in range(12)
    ]
    return [
        vector.tolist()
        for group in (vectors, arc_vectors)
        for vector in np.float32(group)
    ]


INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [1.0, -math.inf],
]
VECTORS = generate_vectors()
ROWS = [
    *enumerate(
        [
            *VECTORS,
            *INVALID_VECTORS,
            *INVALID_VECTORS,
            *VECTORS[:5],
            [1e-40, 0.0],
            [3e38, 3e37],
        ]
    ),
    (3, VECTORS[3]),
    (None, VECTORS[300]),
]


def test_links_match_brute_force_across_cells_and_tiles(spark, no_broadcasts):
    unit_vectors = [
        None if vector in INVALID_VECTORS else np.array(vector) / np.linalg.norm(vector)
        for _, vector in ROWS
    ]

    def is_similar(a, b):
        a, b = unit_vectors[a], unit_vectors[b]
        return a is not None and b is not None and len(a) == len(b) and a @ b >= 0.9

    embeddings_df = with_colliding_columns(
        create_df(spark, ROWS, EMBEDDINGS_SCHEMA), "kept"
    )
    records = collect_records(cluster_embeddings(embeddings_df, part_size=40))
    vec_ids = [vec_id for vec_id, _ in ROWS]
    actual = Counter(
        (row["vec_id"], row["n_links"], row["component_id"]) for row in records
    )
    assert actual == Counter(zip(vec_ids, *connected_components(vec_ids, is_similar)))
    assert all(row["kept"] == (row["vec_id"] == row["component_id"]) for row in records)
    assert_extra_columns_preserved(records)


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_embedding_components_match_reference_sql(spark, tmp_path, rows):
    data_dir = write_table(tmp_path, "embeddings", rows, EMBEDDINGS_SCHEMA)
    assert_matches_sql(spark, embedding_components, data_dir, "embeddings")
