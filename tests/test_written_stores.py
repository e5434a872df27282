"""Tests for persisted job output and the idempotency of reruns."""

import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from cloakroom.operators.records import ValidationRules
from cloakroom.plans.consistency.public_store import repair_public, repair_public_store
from cloakroom.plans.history.compaction import (
    RecordLossError,
    compact_by_day,
    compact_master_store,
)
from cloakroom.plans.history.retention import retained_records
from cloakroom.plans.history.snapshots import (
    DEFAULT_COMPARISON_TS,
    DEFAULT_SNAPSHOT_TS,
    snapshot,
)
from cloakroom.plans.history.versions import (
    build_versions,
    merge_versions,
    open_history,
)
from cloakroom.plans.intake.backfill import (
    backfill_public_store,
    reprocess_quarantined,
    replay_quarantine,
)
from cloakroom.plans.intake.ingest import ingest_batch
from cloakroom.plans.intake.messages import write_accepted_and_quarantined
from cloakroom.plans.intake.resolution import upsert_known_patients
from cloakroom.plans.linkage.persons import merge_duplicate_ids
from cloakroom.plans.privacy.erasure import (
    erase,
    erase_patients,
    erase_quarantined_messages,
)
from cloakroom.plans.privacy.leaks import redact
from cloakroom.plans.privacy.releases import rekey_public_release
from cloakroom.plans.registry.loading import preregister_identities, rebuild_registry
from cloakroom.schemas import MASTER_SCHEMA, MESSAGES_SCHEMA, PUBLIC_SCHEMA
from cloakroom.sources.inputs import read_table
from cloakroom.sources.stores import Stores
from cloakroom.sources.tables import PendingWrite, Table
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
    write_tables,
)

# Synthetic rejected messages. The erasure request is for Ada, born on 2 January 1990.
REJECTS_ABOUT_ADA = [
    message(1, "Ada", "x" * 16),
    message(2, "Ada", "Red", dob="01/02/1990"),
    message(3, "Ada", "Red", dob="02.01.1990"),
    message(4, "Ada", "Red", dob=19900102),
    message(5, "Ada", "Red", dob="2 Jan 1990"),
    message(6, "Ada", "Red", dob=None),
    raw_message(
        7, b'{"name": "\\u0041da", "DOB": "1990-01-02", "favorite_color": "\xff'
    ),
    raw_message(8, b'{"name":"Ada","DOB":"19'),
]
REJECTS_ABOUT_OTHERS = [
    message(11, "Ada", "x" * 16, dob="1990-02-01"),
    message(12, "Ada", "Red", dob="12/31/1970"),
    message(13, "Bo", "Red", dob="01/02/1990"),
    message(14, "Bo", "Red", dob="unknown"),
    message(15, None, "Red"),
    raw_message(16, b'{"name": "Ada", "DOB": "1970-12-31"'),
    raw_message(17, None),
]


@pytest.mark.parametrize(
    "job",
    [
        backfill_public_store,
        replay_quarantine,
        preregister_identities,
        rebuild_registry,
        erase_patients,
    ],
)
def test_rerun_writes_no_data(spark, odd_dir, tmp_path, job):
    first_result = collect_row_counts(job(spark, odd_dir, output_dir=str(tmp_path)))
    initial_mtimes = get_parquet_mtimes(tmp_path)
    assert (
        collect_row_counts(job(spark, odd_dir, output_dir=str(tmp_path)))
        == first_result
    )
    assert get_parquet_mtimes(tmp_path) == initial_mtimes


def test_repair_public_store_is_idempotent(spark, odd_dir, tmp_path):
    changes_df = repair_public_store(spark, odd_dir, str(tmp_path))
    assert {row[1] for row in collect_row_counts(changes_df)} == {
        "inserted",
        "updated",
        "deleted",
    }
    assert repair_public_store(spark, odd_dir, str(tmp_path)).isEmpty()


def test_upsert_known_patients_is_idempotent(spark, odd_dir, tmp_path):
    first_result = collect_row_counts(
        upsert_known_patients(spark, odd_dir, str(tmp_path))
    )
    assert (
        collect_row_counts(upsert_known_patients(spark, odd_dir, str(tmp_path)))
        == first_result
    )


def test_every_message_is_either_accepted_or_quarantined_unchanged(
    spark, odd_dir, tmp_path
):
    messages_df = read_table(spark, odd_dir, "patient_messages")
    accepted_df, quarantined_df = write_accepted_and_quarantined(
        messages_df, str(tmp_path)
    )
    assert collect_row_counts(accepted_df.select(*Record._fields)) == Counter(ACCEPTED)
    rejected_df = messages_df.distinct().join(accepted_df, "msg_id", "left_anti")
    assert collect_row_counts(quarantined_df.drop("reason")) == collect_row_counts(
        rejected_df
    )


def test_incremental_history_merge_matches_full_build(spark, tmp_path):
    records = TABLES["master_records"]
    history = open_history(spark, str(tmp_path))
    for start in range(3):
        merge_versions(history, create_df(spark, records[start::3], MASTER_SCHEMA))
    assert merge_versions(history, create_df(spark, records, MASTER_SCHEMA)) == 0
    expected_df = build_versions(create_df(spark, records, MASTER_SCHEMA)).select(
        *history.schema.names
    )
    assert collect_row_counts(history.read()) == collect_row_counts(expected_df)


def test_compaction_deduplicates_and_partitions_by_day(spark, odd_dir, tmp_path):
    for _ in range(2):
        compact_master_store(spark, odd_dir, str(tmp_path))
    table = Table(spark, str(tmp_path), MASTER_SCHEMA)
    assert collect_row_counts(table.read()) == Counter(set(TABLES["master_records"]))
    [folder] = table.current_folders()
    expected_partitions = {
        f"ingest_date={row[1].date()}" for row in TABLES["master_records"]
    }
    assert {
        path.name for path in Path(folder).iterdir() if path.is_dir()
    } == expected_partitions


def test_compaction_is_not_committed_on_record_loss(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path), MASTER_SCHEMA)
    original_read = PendingWrite.read
    monkeypatch.setattr(
        PendingWrite, "read", lambda self: original_read(self).where("msg_id <> 0")
    )
    with pytest.raises(RecordLossError):
        compact_by_day(table, create_df(spark, TABLES["master_records"], MASTER_SCHEMA))
    assert not table.is_written()


@pytest.mark.parametrize("instant", [DEFAULT_SNAPSHOT_TS, DEFAULT_COMPARISON_TS])
def test_retention_preserves_snapshots_at_or_after_cutoff(spark, odd_dir, instant):
    master_df = read_table(spark, odd_dir, "master_records")
    retained_df = retained_records(master_df, DEFAULT_SNAPSHOT_TS)
    assert collect_row_counts(snapshot(retained_df, instant)) == collect_row_counts(
        snapshot(master_df, instant)
    )


def test_merged_stores_use_only_surviving_ids(spark, odd_dir, tmp_path):
    result_df = merge_duplicate_ids(spark, odd_dir, str(tmp_path))
    survivor_by_uuid = collect_as_map(result_df.select("uuid", "survivor_uuid"))
    stores = Stores.under(spark, str(tmp_path))
    assert collect_row_counts(stores.registry.read()) == Counter(
        (name, dob, survivor_by_uuid[uuid])
        for name, dob, uuid in TABLES["identity_registry"]
    )
    expected_uuids = {survivor_by_uuid[row[4]] for row in TABLES["master_records"]}
    assert collect_as_map(stores.public.read()).keys() == expected_uuids


def test_erasure_is_resumable_and_persists_after_reingest(
    spark, stores, tmp_path, monkeypatch
):
    messages = [
        message(1, "Ada", "Red"),
        message(2, "Ada", "x" * 16),
        message(3, "Bo", "Teal"),
    ]
    messages_df = create_df(spark, messages, MESSAGES_SCHEMA)
    erasure_request_df = create_df(
        spark, [("Ada", date(1990, 1, 2))], "name string, dob date"
    )
    ingest_batch(messages_df, stores)

    def raise_store_unavailable(df, number):
        raise OSError("store out of reach")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="out of reach"):
        patch.setattr(stores.public, "replace", raise_store_unavailable)
        erase(stores, erasure_request_df)
    assert erase(stores, erasure_request_df) == []

    assert ingest_batch(messages_df, stores).n_stored_before == 3
    assert list(collect_as_map(stores.public.read()).values()) == ["Teal"]
    assert not any(b"Ada" in path.read_bytes() for path in get_parquet_mtimes(tmp_path))


def test_replay_does_not_restore_erased_patient(spark, stores):
    messages = [message(20, "Ada", "Red"), *REJECTS_ABOUT_ADA, *REJECTS_ABOUT_OTHERS]
    ingest_batch(create_df(spark, messages, MESSAGES_SCHEMA), stores)
    erase(
        stores, create_df(spark, [("Ada", date(1990, 1, 2))], "name string, dob date")
    )
    ingest_batch(create_df(spark, messages, MESSAGES_SCHEMA), stores)
    reprocess_quarantined(
        stores,
        ValidationRules(30, ("yyyy-MM-dd", "MM/dd/yyyy", "dd.MM.yyyy", "yyyyMMdd")),
    )

    expected = {
        ("Ada", date(1990, 2, 1)),
        ("Ada", date(1970, 12, 31)),
        ("Bo", date(1990, 1, 2)),
    }
    for store in stores.registry, stores.master:
        assert collect_row_counts(store.read().select("name", "dob")) == Counter(
            expected
        )
    assert stores.public.read().count() == stores.latest.read().count() == 3
    assert set(collect_as_map(stores.quarantine.read().select("msg_id", "reason"))) == {
        14,
        15,
        16,
        17,
    }


def test_erasure_matches_rejected_messages_by_name_variant_or_msg_id(spark, tmp_path):
    dob = date(1990, 1, 2)
    indirect_matches = [message(21, "A. Park", "Red", dob=""), raw_message(22, b"")]
    data_dir = write_tables(
        tmp_path,
        identity_registry=[
            ("Ada", dob, patient_id(1)),
            ("A. Park", dob, patient_id(1)),
        ],
        master_records=[(22, at(0), at(0), 0, patient_id(1), "Ada", dob, None)],
        access_requests=[(1, at(0), 1, "erase", "Ada", dob, None)],
        patient_messages=2
        * [*REJECTS_ABOUT_ADA, *REJECTS_ABOUT_OTHERS, *indirect_matches],
    )
    erased = collect_as_map(
        erase_quarantined_messages(spark, data_dir).select("msg_id", "reason")
    )
    assert erased.keys() == {1, 2, 3, 4, 5, 6, 7, 8, 21, 22}


def test_erasure_and_repair_update_database_stores(spark, stores, database):
    stores = stores.in_database(database)
    messages = [message(1, "Ada", "Red"), message(2, "Bo", "Teal")]
    ingest_batch(create_df(spark, messages, MESSAGES_SCHEMA), stores)
    erase(
        stores, create_df(spark, [("Ada", date(1990, 1, 2))], "name string, dob date")
    )
    [(name, _, uuid)] = collect_row_counts(stores.registry.read())
    assert (name, collect_as_map(stores.public.read())) == ("Bo", {uuid: "Teal"})

    stores.public.upsert(
        create_df(spark, [(uuid, None), (patient_id(1), "Orphan")], PUBLIC_SCHEMA)
    )
    repair_public(stores.public, stores.master.read(), stores.registry.read())
    assert collect_as_map(stores.public.read()) == {uuid: "Teal"}


def test_redact_removes_pii_from_batch_log(spark, odd_dir):
    log_df = read_table(spark, odd_dir, "batch_log")
    before, after = (
        json.dumps(collect_records(df), default=str) for df in (log_df, redact(log_df))
    )
    for pii_value in ("Ada", "1990-01-02"):
        assert pii_value in before
        assert pii_value not in after
    preserved_cols = ["batch_id", "start_ts", "finish_ts", "write_errors.target"]
    assert collect_records(redact(log_df).select(*preserved_cols)) == collect_records(
        log_df.select(*preserved_cols)
    )


def test_release_ids_are_disjoint_from_store_and_other_releases(
    spark, odd_dir, tmp_path
):
    # The recipient keys are dummy values for this test.
    first_release = collect_as_map(
        rekey_public_release(spark, odd_dir, b"first", str(tmp_path))
    )
    second_release = collect_as_map(rekey_public_release(spark, odd_dir, b"second"))
    assert first_release.keys().isdisjoint(second_release)
    csv_text = "".join(
        path.read_text("utf-8") for path in (tmp_path / "release").glob("*.csv")
    )
    assert csv_text.startswith("release_id,favorite_color\n")
    assert not any(uuid in csv_text for uuid, _ in TABLES["public_records"])

    mapping = Table(
        spark, f"{tmp_path}/private/mapping", "uuid string, release_id string"
    )
    color_by_uuid = {
        uuid: first_release[release_id]
        for uuid, release_id in collect_as_map(mapping.read()).items()
    }
    assert color_by_uuid == dict(TABLES["public_records"])
