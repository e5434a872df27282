"""Test physical plan properties that cannot be verified from results on small tables."""

import re

import pytest
from pyspark.sql import functions as F

from cloakroom.loadtest.acceptance import load_test_acceptance
from cloakroom.plans.consistency.keys import check_primary_keys
from cloakroom.plans.history.compaction import compact_by_day
from cloakroom.plans.history.snapshots import snapshot_as_of, snapshot_diff
from cloakroom.plans.history.versions import build_versions, history_incremental_merge
from cloakroom.plans.linkage.duplicates import near_duplicate_identities
from cloakroom.plans.operations.topic import topic_offset_audit
from cloakroom.plans.privacy.releases import preview_public_json, public_color_counts
from cloakroom.sources.inputs import read_table
from tests.support import collect_row_counts, corrupt_parquet_data, settings


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(job, data_dir=odd_dir):
        with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
            job(spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


def test_payload_is_parsed_once_for_all_rules(plan_of):
    assert plan_of(check_primary_keys).count("from_json(") == 1


def test_offset_audit_prunes_payload_column(plan_of):
    assert "payload" not in plan_of(topic_offset_audit)


@pytest.mark.parametrize("job", [snapshot_as_of, snapshot_diff])
def test_snapshots_use_partial_aggregation_and_single_shuffle(plan_of, job):
    plan = plan_of(job)
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan


def test_store_snapshot_prunes_later_partitions_and_appends(
    spark, odd_dir, stores, plan_of
):
    records_df = read_table(spark, odd_dir, "master_records")
    stores.take_over(master_records=records_df)
    compact_by_day(stores.master)
    stores.take_over(master_records=records_df.where("ingest_ts > '2024-01-20'"))
    partitioned_dir, appended_dir = stores.master.current_folders()
    corrupt_parquet_data(f"{partitioned_dir}/ingest_date=2024-01-22")
    corrupt_parquet_data(appended_dir)
    plan = plan_of(snapshot_as_of, stores.private_dir)
    assert re.search(r"PartitionFilters: \[[^]]*ingest_date#\d+ <= 2024-01-15", plan)
    store_snapshot = collect_row_counts(snapshot_as_of(spark, stores.private_dir))
    assert store_snapshot == collect_row_counts(snapshot_as_of(spark, odd_dir))


@pytest.mark.parametrize(
    ("uuid", "n_scans"), [("msg_id", 1), ("msg_id % 50 DIV 49", 2)]
)
def test_history_adds_second_scan_only_for_hot_keys(sample_dir, plan_of, uuid, n_scans):
    def build_history(spark, data_dir):
        master_df = read_table(spark, data_dir, "master_records")
        return build_versions(master_df.withColumn("uuid", F.expr(uuid).cast("string")))

    assert plan_of(build_history, sample_dir).count("FileScan") == n_scans


def test_history_deduplicates_and_sorts_in_single_shuffle(plan_of):
    def build_history(spark, data_dir):
        return build_versions(read_table(spark, data_dir, "master_records"))

    assert plan_of(build_history).count("Exchange") == 1


def test_incremental_history_merge_uses_single_join(plan_of, no_broadcasts):
    assert plan_of(history_incremental_merge).count("Join") == 1


def test_preview_avoids_global_sort(plan_of):
    assert "TakeOrderedAndProject" in plan_of(preview_public_json)


@pytest.mark.parametrize(
    "job", [public_color_counts, near_duplicate_identities, load_test_acceptance]
)
def test_large_tables_are_not_broadcast_or_cross_joined(plan_of, no_broadcasts, job):
    assert not re.search("Broadcast|Cartesian", plan_of(job))
