import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cloakroom.llm.queries import shard_assignments
from cloakroom.llm.sharding import (
    FeistelPermutation,
    row_number_at,
    shard_documents,
    write_shards,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    documents,
    with_colliding_columns,
    write_table,
)
from tests.support import collect_records, collect_row_counts, settings

ROWS = (
    EDGE_CASE_DOCUMENTS
    + [(3 * n, "same", "en") for n in range(200)]
    + [(7, "hot", "en")] * 99
)


@pytest.mark.parametrize("size", [1, 2, 5, 64, 65, 4_097, 20_000])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = FeistelPermutation(size, seed=1)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.forward(F.col("id"))
    )
    table = permuted_df.withColumn(
        "back", permutation.backward(F.col("position"))
    ).toArrow()
    assert (
        sorted(table["position"].to_pylist())
        == table["back"].to_pylist()
        == list(range(size))
    )
    if size > 1_000:
        positions = table["position"].to_numpy()
        assert abs(np.corrcoef(positions, np.arange(size))[0, 1]) < 0.05
        assert abs(np.corrcoef(positions[1:], positions[:-1])[0, 1]) < 0.05


def test_permutation_does_not_overflow_at_one_trillion_rows(spark):
    permutation = FeistelPermutation(10**12 + 7, seed=2)
    ids_df = spark.range(10**12 - 1_000, 10**12 + 7)
    round_trip_col = permutation.backward(permutation.forward(ids_df.id))
    assert ids_df.where(round_trip_col != ids_df.id).isEmpty()


def test_shard_assignments_are_balanced_contiguous_and_invertible(spark, tmp_path):
    with settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 40}
    ):
        sharded_df = shard_documents(
            with_colliding_columns(documents(spark, ROWS), "slot"), 7
        )
    row_number_col = row_number_at(F.col("shard"), F.col("slot"), len(ROWS), 7)
    records = collect_records(sharded_df.withColumn("computed", row_number_col))
    assert Counter(tuple(record.values())[:3] for record in records) == Counter(ROWS)
    assignments = sorted((record["slot"], record["shard"]) for record in records)
    assert assignments == [divmod(position, 7) for position in range(len(ROWS))]
    assert all(record["computed"] == record["row_number"] for record in records)
    assert_extra_columns_preserved(records)

    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=20)
    files = sorted((tmp_path / "shards" / "shard=0").rglob("*.parquet"))
    slots = [pq.ParquetFile(path).read()["slot"].to_pylist() for path in files]
    assert slots == [list(range(20)), list(range(20, 40)), list(range(40, 45))]


def test_shuffle_depends_on_seed_not_input_order_or_partitioning(spark):
    baseline = collect_row_counts(shard_documents(documents(spark, ROWS), 7))
    assert (
        collect_row_counts(
            shard_documents(documents(spark, ROWS[::-1]).repartition(3), 7)
        )
        == baseline
    )
    assert (
        len(
            collect_row_counts(shard_documents(documents(spark, ROWS), 7, seed=1))
            & baseline
        )
        < 10
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_computes_sizes_and_checksums_without_python_udfs(
    spark, tmp_path, rows, capsys
):
    result_df = shard_assignments(
        spark, write_table(tmp_path, "documents", rows, DOCUMENTS_SCHEMA)
    )
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    assert collect_row_counts(
        result_df.select("doc_id", "size", "text_crc32")
    ) == Counter(
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in encoded_docs
    )
