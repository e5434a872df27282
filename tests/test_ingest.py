"""Test that ingestion assigns one stable ID per person and applies each message exactly once."""

import json
import logging
from collections import Counter
from dataclasses import replace
from datetime import date

import pytest

from cloakroom.operators.records import extract_valid_records, triage
from cloakroom.plans.consistency.partial_writes import failed_write_impact
from cloakroom.plans.history.compaction import compact_by_day
from cloakroom.plans.intake.ingest import ingest_batch, ingest_triaged
from cloakroom.plans.operations.batches import batch_metrics
from cloakroom.runtime.workspace import cached, side_by_side
from cloakroom.schemas import BATCH_STAGES, MESSAGES_SCHEMA, REGISTRY_SCHEMA
from cloakroom.sources.database import POSTGRESQL
from cloakroom.sources.receipts import find_processed_messages
from cloakroom.sources.tables import PendingWrite
from cloakroom.sources.topics import FolderTopic, TableTopic
from cloakroom.streaming.ingest.drill import (
    preregister_during_ingest,
    stream_attempt_log,
)
from cloakroom.streaming.runner import StreamJob
from tests.brute_force import latest_colors
from tests.odd_tables import ACCEPTED, TABLES, Record
from tests.support import (
    at,
    get_parquet_mtimes,
    create_df,
    collect_as_map,
    message,
    patient_id,
    raw_message,
    collect_records,
    collect_row_counts,
    corrupt_parquet_data,
    settings,
    write_tables,
)

REGISTERED_IDS = {(name, dob): uuid for name, dob, uuid in TABLES["identity_registry"]}


@pytest.fixture
def ingest(spark, stores):
    return lambda *messages: ingest_batch(
        create_df(spark, messages, MESSAGES_SCHEMA), stores
    )


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


def ids_by_identity(df):
    rows = list(collect_row_counts(df.select("name", "dob", "uuid")).elements())
    ids = {(name, dob): uuid for name, dob, uuid in rows}
    assert len(ids) == len(rows)
    return ids


def assert_existing_ids_preserved_and_new_ids_unique(ids, records):
    assert ids.keys() == REGISTERED_IDS.keys() | {
        (record.name, record.dob) for record in records
    }
    assert ids.items() >= REGISTERED_IDS.items()
    id_counts = Counter(ids.values())
    assert all(
        id_counts[ids[identity]] == 1 for identity in ids.keys() - REGISTERED_IDS.keys()
    )


def get_public_colors_by_name(stores):
    joined_df = stores.public.read().join(stores.registry.read(), "uuid", "left")
    return collect_as_map(joined_df.select("name", "favorite_color"))


@pytest.mark.parametrize(
    "layout", ["small", "large registry", "large batches", "database"]
)
def test_results_are_independent_of_batch_boundaries(spark, stores, database, layout):
    broadcast_threshold = {"large registry": "15k", "large batches": "-1"}.get(
        layout, "10m"
    )
    filler_rows = [
        (f"Bystander {n}", date(1950, 1, 1), patient_id(n)) for n in range(100, 900)
    ]
    if layout == "database":
        stores = stores.in_database(database)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_threshold}):
        stores.take_over(
            create_df(spark, TABLES["identity_registry"] + filler_rows, REGISTRY_SCHEMA)
        )
        for start in range(3):
            ingest_batch(
                create_df(spark, TABLES["patient_messages"][start::3], MESSAGES_SCHEMA),
                stores,
            )
        ids = ids_by_identity(
            stores.registry.read().where("name NOT LIKE 'Bystander%'")
        )
        public_colors = collect_as_map(stores.public.read())

    assert_existing_ids_preserved_and_new_ids_unique(ids, ACCEPTED)
    assert public_colors == latest_colors(ACCEPTED, ids)
    assert collect_row_counts(
        stores.master.read().select(*Record._fields, "uuid")
    ) == Counter((*record, ids[record.name, record.dob]) for record in ACCEPTED)
    accepted_ids = {record.msg_id for record in ACCEPTED}
    assert collect_row_counts(stores.quarantine.read().drop("reason")) == Counter(
        {row for row in TABLES["patient_messages"] if row[0] not in accepted_ids}
    )


def test_compaction_between_batches_preserves_results(ingest, stores):
    for start in range(5):
        ingest(*TABLES["patient_messages"][start::5])
        if start == 3:
            for table in stores.parquet_tables():
                table.compact()
            compact_by_day(stores.master)
    ids = ids_by_identity(stores.registry.read())
    assert collect_as_map(stores.public.read()) == latest_colors(ACCEPTED, ids)
    assert collect_row_counts(stores.master.read().select(*Record._fields)) == Counter(
        ACCEPTED
    )
    assert len(stores.master.current_folders()) == 2


def test_latest_message_wins_even_with_null_color(ingest, stores):
    ingest(message(5, "Ada", "Red", seconds=1), message(6, "Ada", None, seconds=1))
    ingest(message(4, "Ada", "Tied", seconds=1), message(7, "Ada", "Late", seconds=0))
    assert get_public_colors_by_name(stores) == {"Ada": None}
    assert stores.master.read().count() == 4


def test_empty_batches_and_redeliveries_write_nothing(ingest, tmp_path):
    assert ingest().n_messages == 0
    assert not (tmp_path / "stores").exists()

    messages = [message(1, "Ada", "Red"), raw_message(2, None)]
    first = ingest(*messages, *messages)
    mtimes_before = get_parquet_mtimes(tmp_path)
    second = ingest(*messages)
    assert (first.n_accepted, first.n_rejected, first.n_stored_before) == (1, 1, 0)
    assert (second.n_accepted, second.n_rejected, second.n_stored_before) == (0, 0, 2)
    assert get_parquet_mtimes(tmp_path) == mtimes_before


def test_database_stores_names_of_any_length(spark, stores, database):
    stores = stores.in_database(database)
    colors = {
        "\U00020bb7" * 2_500: None,
        "x" * 40_000: "Red",
        "x" * 40_001: "",
        "Ada": "R\0d",
    }
    for first_id in (0, 10):
        messages = [
            message(n, *fields)
            for n, fields in enumerate(colors.items(), start=first_id)
        ]
        ingest_batch(create_df(spark, messages, MESSAGES_SCHEMA), stores)
    assert get_public_colors_by_name(stores) == colors
    assert (
        extract_valid_records(
            create_df(spark, messages, MESSAGES_SCHEMA), POSTGRESQL.rules
        ).count()
        == 3
    )


def test_mid_batch_preregistration_matches_sequential_processing(spark, odd_dir):
    proposed_ids = {
        (name, dob): uuid.lower()
        for _, name, dob, uuid in sorted(TABLES["preregistrations"], reverse=True)
        if None not in (name, dob, uuid) and len(uuid) == 36
    }
    n_records = Counter((record.name, record.dob) for record in ACCEPTED)
    known_ids = proposed_ids | REGISTERED_IDS
    ids = {identity: identity for identity in n_records} | known_ids
    origins = dict.fromkeys(proposed_ids, "preregistered") | dict.fromkeys(
        REGISTERED_IDS, "registry"
    )
    colors = latest_colors(ACCEPTED, ids)
    assert collect_row_counts(preregister_during_ingest(spark, odd_dir)) == Counter(
        (
            *identity,
            origins.get(identity, "ingest"),
            known_ids.get(identity),
            n_records[identity],
            colors.get(uuid),
        )
        for identity, uuid in ids.items()
    )


def test_running_stream_reads_each_publish_as_one_micro_batch(spark, tmp_path):
    (tmp_path / "topic").mkdir()
    topic = TableTopic(spark, str(tmp_path / "topic"))
    batch_sizes = []
    messages_df = create_df(
        spark, [message(n, "Ada", "Red") for n in range(60)], MESSAGES_SCHEMA
    ).repartition(30)

    def record_batch_size(batch_df, batch_id):
        batch_sizes.append(batch_df.count())

    query = StreamJob(
        topic.stream(), record_batch_size, str(tmp_path / "progress")
    ).start("0 seconds")
    try:
        for _ in range(3):
            topic.publish(messages_df)
            query.processAllAvailable()
    finally:
        query.stop()
    assert batch_sizes == [60] * 3


def test_public_files_and_logs_contain_no_pii(spark, ingest, stores, caplog):
    with caplog.at_level(logging.INFO, "cloakroom"):
        ingest(message(1, "Ada", "Red"), message(2, "Ada", "far too long a colour"))
    assert "batch 0 took" in caplog.text
    assert "Ada" not in caplog.text
    assert "1990" not in caplog.text
    reader = spark.read.options(recursiveFileLookup=True, mergeSchema=True)
    assert reader.parquet(stores.public.path).columns == ["uuid", "favorite_color"]


def test_ids_are_stable_after_mid_batch_cache_eviction(
    spark, ingest, stores, monkeypatch
):
    original_commit = PendingWrite.commit

    def commit_and_clear_cache(pending_write):
        original_commit(pending_write)
        spark.catalog.clearCache()

    monkeypatch.setattr(PendingWrite, "commit", commit_and_clear_cache)
    ingest(message(1, "Ada", "Red"), message(2, "Bo", "Teal"))
    assert get_public_colors_by_name(stores) == {"Ada": "Red", "Bo": "Teal"}
    assert ids_by_identity(stores.master.read()) == ids_by_identity(
        stores.registry.read()
    )


def test_deduplication_skips_old_files_despite_late_rows_and_sparse_offsets(
    ingest, stores
):
    # Message IDs that differ by a multiple of 3 share a topic partition.
    large_id, six_days = 3 * 2**40, 6 * 24 * 3600
    ingest(
        message(1, "Ada", "Red"),
        message(large_id, "Bo", "Red"),
        raw_message(large_id + 3, None),
    )
    corrupt_parquet_data(stores.master.path)
    corrupt_parquet_data(stores.quarantine.path)
    report = ingest(
        message(4, "Ada", "Teal", seconds=60),
        message(7, "Cy", "Late", seconds=-six_days),
        message(large_id + 6, "Bo", "Late", seconds=-six_days),
    )
    assert report.n_accepted == 3
    assert get_public_colors_by_name(stores) == {
        "Ada": "Teal",
        "Bo": "Red",
        "Cy": "Late",
    }

    corrupt_parquet_data(stores.latest.path)
    ingest(message(10, "Bo", "On time", seconds=120))
    assert get_public_colors_by_name(stores)["Bo"] == "On time"


def test_large_batch_lookup_returns_only_its_own_processed_messages(
    spark, ingest, stores
):
    ingest(*[message(n, "Ada", "Red") for n in range(0, 40, 2)], raw_message(40, None))
    new_messages = [message(n, "Bo", "Teal") for n in range(1, 40, 2)]
    batch_df = create_df(
        spark,
        [*new_messages, message(6, "Ada", "Red"), raw_message(40, None)],
        MESSAGES_SCHEMA,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        processed_df = find_processed_messages(
            batch_df, stores, [(1, 40)], is_small=False
        )
        assert collect_as_map(processed_df) == {6: True, 40: False}
        report = ingest_batch(batch_df, stores)
    assert (report.n_accepted, report.n_rejected, report.n_stored_before) == (20, 0, 2)


def test_caches_are_materialized_before_concurrent_reads(spark, ingest, monkeypatch):
    def get_cached_rdd_ids():
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    def record_cache_count_and_run(session, *actions):
        cache_counts.append(len(get_cached_rdd_ids() - initial_rdd_ids))
        return side_by_side(session, *actions)

    initial_rdd_ids = get_cached_rdd_ids()
    cache_counts = []
    monkeypatch.setattr(
        "cloakroom.plans.intake.ingest.side_by_side", record_cache_count_and_run
    )
    ingest(message(1, "Ada", "Red"))
    assert cache_counts == [1, 3, 3]


def test_stored_ts_matches_public_write_completion(ingest, stores):
    report = ingest(message(1, "Ada", "Red"))
    assert stores.master.read().first().stored_ts == report.stage_ends["known_write"]


def test_small_batch_runs_one_task_despite_many_shuffle_partitions(
    spark, topic, tmp_path
):
    n_tasks = []

    def count_tasks(batch_df, batch_id):
        with cached(batch_df.distinct()) as distinct_df:
            distinct_df.count()
            n_tasks.append(distinct_df.select("msg_id").rdd.getNumPartitions())

    topic.publish(create_df(spark, TABLES["patient_messages"], MESSAGES_SCHEMA))
    with settings(spark, {"spark.sql.shuffle.partitions": 5_000}):
        StreamJob(topic.stream(), count_tasks, str(tmp_path / "progress")).catch_up()
    assert n_tasks == [1]


def test_stage_timing_does_not_cache_extra_batch_copy(
    spark, ingest, stores, monkeypatch
):
    def count_cached_batch_copies(first_id, keep_log):
        cached_row_counts = []

        def count_and_cache(df):
            cached_row_counts.append(df.count())
            return cached(df)

        monkeypatch.setattr("cloakroom.plans.intake.ingest.cached", count_and_cache)
        names = [f"Newcomer {first_id}", *["Ada"] * 9]
        messages = [
            message(n, name, "Teal") for n, name in enumerate(names, start=first_id)
        ]
        report = ingest_triaged(
            triage(create_df(spark, messages, MESSAGES_SCHEMA)),
            stores,
            1,
            keep_log=keep_log,
        )
        assert (report.n_accepted, report.n_new) == (10, 1)
        return cached_row_counts.count(len(messages))

    ingest(message(1, "Ada", "Red"))
    assert (
        count_cached_batch_copies(10, keep_log=True)
        == count_cached_batch_copies(20, keep_log=False)
        == 2
    )


def test_data_published_by_one_task_is_read_by_multiple_tasks(spark, tmp_path):
    topic = TableTopic(spark, str(tmp_path))
    position_exprs = ["id AS msg_id", "0 AS topic_partition", "id AS topic_offset"]
    content_exprs = [
        "localtimestamp() AS ingest_ts",
        "unhex(sha2(string(id), 512)) AS payload",
    ]
    topic.publish(
        spark.range(0, 100_000, 1, 1).selectExpr(*position_exprs, *content_exprs)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        rows_per_task = collect_row_counts(
            topic.read().selectExpr("spark_partition_id()")
        )
    assert rows_per_task.total() == 100_000
    assert max(rows_per_task.values()) < 40_000


def test_attempt_log_records_successful_and_failed_attempts(spark, tmp_path):
    seconds_per_hour, dob = 3_600, date(1990, 1, 2)
    new_patient_messages = [
        message(10 + n, f"Person {n % 7}", None, 0) for n in range(9)
    ]
    data_dir = write_tables(
        tmp_path,
        identity_registry=[("Ada", dob, patient_id(1))],
        patient_messages=[
            message(1, "Ada", "Red", 13 * seconds_per_hour),
            *new_patient_messages * 2,
            raw_message(2, None),
            message(3, "Ada", "Late", 7 * seconds_per_hour),
        ],
    )
    attempts = collect_records(stream_attempt_log(spark, data_dir).orderBy("start_ts"))
    assert [tuple(attempt.values())[:6] for attempt in attempts] == [
        (0, 1, None, 1, 0, 0),
        (2, 1, "registry", None, None, None),
        (2, 2, None, 9, 1, 7),
        (3, 1, None, 1, 0, 0),
    ]
    first, failed, retried, late = (
        json.loads(attempt["previews"] or "null") for attempt in attempts
    )
    assert first == late == [{"uuid": patient_id(1), "favorite_color": "Red"}]
    assert failed is None
    assert [row["favorite_color"] for row in retried] == [None] * 5
    for attempt in attempts:
        timestamps = [attempt[f"{stage}_ts"] for stage in ["start", *BATCH_STAGES]]
        n_reached = 6 if attempt["failed_target"] else 10
        assert timestamps == sorted(set(timestamps[:n_reached])) + [None] * (
            10 - n_reached
        )
        assert timestamps[0] > at(0)
