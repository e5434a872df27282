"""A Bloom filter over the registry that detects definitely new identities without a lookup."""

import math

from pyspark.sql import DataFrame, SparkSession

from cloakroom.operators.identity import distinct_identities
from cloakroom.operators.membership import (
    compute_block_count,
    build_bloom_filter,
    with_membership,
)
from cloakroom.operators.records import extract_valid_records
from cloakroom.runtime.workspace import create_temp_folder
from cloakroom.schemas import IDENTITY_COLUMNS
from cloakroom.sources.inputs import read_messages, read_table
from cloakroom.sources.tables import write_table

_BLOCKS_PER_FILE = 2_000_000


def write_registry_bloom_filter(registry: DataFrame, path: str) -> DataFrame:
    """Write a Bloom filter that uses under three bytes per identity and holds no names or dates."""
    n_blocks = compute_block_count(registry.count())
    bloom_filter = build_bloom_filter(registry, IDENTITY_COLUMNS, n_blocks)
    return write_table(
        bloom_filter.repartition(math.ceil(n_blocks / _BLOCKS_PER_FILE), "block"), path
    )


def approx_registry_membership(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test pending identities against the Bloom filter. `maybe_known` has no false negatives."""
    registry = read_table(spark, data_dir, "identity_registry")
    bloom_filter = write_registry_bloom_filter(
        registry, output_dir or create_temp_folder(spark, "summary")
    )
    identities = distinct_identities(
        extract_valid_records(read_messages(spark, data_dir))
    )
    return with_membership(identities, IDENTITY_COLUMNS, bloom_filter, "maybe_known")
