"""Test that live tables handle late rows, redeliveries, restarts and replayed batches."""

import itertools
import re
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cloakroom.catalog import discover_jobs
from cloakroom.plans.intake.ingest import ingest_batch
from cloakroom.plans.privacy.erasure import erase
from cloakroom.schemas import MESSAGES_SCHEMA
from cloakroom.sources.inputs import stream_table
from cloakroom.sources.tables import PendingWrite
from cloakroom.streaming.live.delivery import stream_delivery_check
from cloakroom.streaming.live.patients import (
    live_color_counts,
    stream_live_color_counts,
    stream_patient_sessions,
)
from cloakroom.streaming.live.retries import deduplicate_retries, stream_drop_retries
from cloakroom.streaming.live.traffic import stream_minute_throughput
from tests.odd_tables import TABLES
from tests.support import (
    assert_matches_sql,
    at,
    create_df,
    collect_as_map,
    message,
    raw_message,
    collect_records,
    collect_row_counts,
    corrupt_parquet_data,
    write_tables,
)

LIVE_JOBS = {
    name: job for name, job in discover_jobs().items() if ".live." in job.__module__
}
STREAMED_TABLES = ["patient_messages", "master_records", "sent_records"]
ADA_KEY = ("Ada", date(1990, 1, 2))


def deliver_input_batch(base_dir, batch_index, n_batches):
    """Write one batch of the edge-case tables and return the data directory.

    The tables are unordered, so every batch contains late rows and duplicates of earlier rows.
    """
    tables = {table: TABLES[table][batch_index::n_batches] for table in STREAMED_TABLES}
    registry = TABLES["identity_registry"] if batch_index == 0 else []
    return write_tables(base_dir / "data", identity_registry=registry, **tables)


def stored(msg_id, seconds, color="Red"):
    return (msg_id, at(seconds), at(seconds), 0, "id", *ADA_KEY, color)


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_recovers_from_crash_after_each_table_commit(
    spark, tmp_path, monkeypatch, name
):
    job = LIVE_JOBS[name]
    output_dir = str(tmp_path / "output")
    original_commit = PendingWrite.commit
    crashed_paths = set()

    def commit_and_crash_once(pending_write):
        original_commit(pending_write)
        if pending_write.table.path not in crashed_paths:
            crashed_paths.add(pending_write.table.path)
            raise OSError("crashed on purpose")

    job(spark, deliver_input_batch(tmp_path, 0, 3), output_dir)
    data_dir = deliver_input_batch(tmp_path, 1, 3)
    monkeypatch.setattr(PendingWrite, "commit", commit_and_crash_once)
    table_dirs = [
        path for path in Path(output_dir).iterdir() if path.name != "progress"
    ]
    for _ in table_dirs:
        with pytest.raises(StreamingQueryException, match="crashed on purpose"):
            job(spark, data_dir, output_dir)

    deliver_input_batch(tmp_path, 2, 3)
    assert_matches_sql(job(spark, data_dir, output_dir), job, data_dir)


def test_throughput_counts_late_rows_with_bounded_state(spark, tmp_path):
    for batch_index in range(2):
        data_dir = deliver_input_batch(tmp_path, batch_index, 2)
        result_df = stream_minute_throughput(
            spark, data_dir, str(tmp_path / "output"), "10 minutes"
        )
    assert_matches_sql(result_df, stream_minute_throughput, data_dir)


def test_color_counts_update_without_python_udfs(
    spark, tmp_path, capsys, no_broadcasts
):
    data_dir = write_tables(tmp_path / "data")
    stream_df = stream_table(spark, data_dir, "master_records")
    live_table = live_color_counts(stream_df, str(tmp_path / "output"))
    live_table.job.stream.explain()
    assert not re.search("InPandas|InArrow|EvalPython", capsys.readouterr().out)

    def append_and_get_counts(*records):
        write_tables(data_dir, master_records=records)
        return collect_as_map(live_table.refresh())

    def make_null_uuid_record(msg_id, color):
        return (msg_id, at(0), at(0), 0, None, *ADA_KEY, color)

    assert append_and_get_counts(
        stored(2, 5), stored(2, 5), make_null_uuid_record(7, "Red")
    ) == {"Red": 2}
    assert append_and_get_counts(
        stored(3, 5, None), make_null_uuid_record(8, "Teal")
    ) == {None: 1, "Teal": 1}
    live_table.compact()
    assert append_and_get_counts(stored(1, 5, "Tied"), stored(4, 0, "Late")) == {
        None: 1,
        "Teal": 1,
    }


def test_late_record_merges_two_sessions(spark, tmp_path):
    def append_and_get_sessions(*records):
        data_dir = write_tables(tmp_path / "data", master_records=records)
        return collect_row_counts(
            stream_patient_sessions(spark, data_dir, str(tmp_path / "output"))
        )

    assert len(append_and_get_sessions(stored(1, 0), stored(2, 3_600, None))) == 2
    assert append_and_get_sessions(stored(3, 1_800)) == Counter(
        [("id", at(0), at(3_600), 3, None)]
    )


def test_late_original_message_replaces_its_retry(spark, tmp_path):
    def append_and_deduplicate(*messages):
        data_dir = write_tables(tmp_path / "data", patient_messages=messages)
        stream_df = stream_table(spark, data_dir, "patient_messages")
        deduplicated_df = deduplicate_retries(
            stream_df, str(tmp_path / "output")
        ).refresh()
        return collect_as_map(deduplicated_df.select("first_msg_id", "payload"))

    assert append_and_deduplicate(raw_message(2, b"a", 5), raw_message(3, None, 5)) == {
        2: b"a",
        3: None,
    }
    late_messages = [raw_message(1, b"a", 0), raw_message(4, None, 5)]
    assert append_and_deduplicate(*late_messages) == {1: b"a", 3: None, 4: None}


def test_delivery_status_updates_as_matching_records_arrive(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.iterdir())
    data_dir = write_tables(
        tmp_path / "data", sent_records=[(1, 0, at(4), *ADA_KEY, "Red")]
    )
    statuses = []
    for matching_records in [], [stored(1, 9)], [stored(2, 6), stored(3, 3)]:
        write_tables(data_dir, master_records=matching_records)
        statuses += collect_row_counts(
            stream_delivery_check(spark, data_dir, str(tmp_path / "output"))
        )
    assert statuses == [
        (1, None, "missing"),
        (1, 5_000_000, "slow"),
        (1, 2_000_000, "on_time"),
    ]
    assert set(checkpoint_dir.iterdir()) == dirs_before


@pytest.mark.parametrize(
    "job", [stream_patient_sessions, stream_delivery_check, stream_drop_retries]
)
def test_batch_skips_stored_data_between_late_and_on_time_rows(spark, tmp_path, job):
    def run_batch(*time_offsets):
        tables = {
            "master_records": [stored(seconds, seconds) for seconds in time_offsets],
            "patient_messages": [
                raw_message(seconds, b"a", seconds) for seconds in time_offsets
            ],
        }
        job(spark, write_tables(tmp_path / "data", **tables), str(tmp_path / "output"))

    run_batch(0)
    corrupt_parquet_data(tmp_path / "output")
    run_batch(7_200, -6 * 24 * 3_600)


def test_live_tables_ignore_uncommitted_batch_and_erased_patient(
    spark, stores, tmp_path
):
    ingest_batch(
        create_df(
            spark, [message(1, "Ada", "Red"), message(2, "Bo", None)], MESSAGES_SCHEMA
        ),
        stores,
    )
    erase(stores, create_df(spark, [ADA_KEY], "name string, dob date"))
    [record] = collect_records(stores.master.read())
    uncommitted_values = {
        "msg_id": F.lit(3).cast("bigint"),
        "uuid": F.lit("id"),
        "name": F.lit("Cy"),
    }
    stores.master.prepare(stores.master.read().withColumns(uncommitted_values))

    patients = [
        ("Ada", ADA_KEY[1], "Red"),
        ("Bo", ADA_KEY[1], None),
        ("Cy", ADA_KEY[1], None),
    ]
    sent_records = [
        (sent_id, 0, record["stored_ts"], *patient)
        for sent_id, patient in enumerate(patients)
    ]
    data_dir = f"{stores.private_dir},{write_tables(tmp_path / 'data', sent_records=sent_records)}"
    assert collect_as_map(stream_live_color_counts(spark, data_dir)) == {None: 1}
    assert [
        row[0] for row in collect_row_counts(stream_patient_sessions(spark, data_dir))
    ] == [record["uuid"]]
    statuses = collect_as_map(stream_delivery_check(spark, data_dir).drop("delay_us"))
    assert statuses == {0: "missing", 1: "on_time", 2: "missing"}


def test_streams_from_ingest_audit_store_across_compactions(spark, stores, tmp_path):
    msg_ids = itertools.count()

    def ingest_and_get_counts(**colors):
        messages = [
            message(next(msg_ids), name, color) for name, color in colors.items()
        ]
        ingest_batch(create_df(spark, messages, MESSAGES_SCHEMA), stores)
        stores.master.compact()
        stores.master.purge()
        counts_df = stream_live_color_counts(
            spark, stores.private_dir, str(tmp_path / "output")
        )
        return collect_as_map(counts_df)

    assert ingest_and_get_counts(Ada="Red", Bo="Teal") == {"Red": 1, "Teal": 1}
    assert ingest_and_get_counts(Bo="Red", Cy=None) == {"Red": 2, None: 1}
