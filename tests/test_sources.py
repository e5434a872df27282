"""Test that text exports, topics and the database preserve values exactly."""

from collections import Counter
from datetime import UTC, date
from unittest.mock import MagicMock

import pytest
from pyspark.sql import functions as F

from cloakroom.operators.records import decode
from cloakroom.schemas import (
    CONTENT_COLUMNS,
    MESSAGES_SCHEMA,
    PUBLIC_SCHEMA,
    REGISTRY_SCHEMA,
)
from cloakroom.sources.database import POSTGRESQL, Database, MissingSettingsError
from cloakroom.sources.database_stores import DatabasePublicStore, DatabaseRegistry
from cloakroom.sources.exports import (
    read_csv,
    read_json_lines,
    write_csv,
    write_json_lines,
)
from cloakroom.sources.inputs import read_table
from cloakroom.sources.tables import WriteConflictError
from cloakroom.sources.topics import (
    FolderTopic,
    KafkaTopic,
    as_messages,
    split_into_deliveries,
    from_kafka,
)
from tests.odd_tables import COLORS, DATES, NAMES
from tests.support import at, create_df, collect_as_map, patient_id, collect_row_counts


@pytest.mark.parametrize(
    ("write", "read"), [(write_csv, read_csv), (write_json_lines, read_json_lines)]
)
def test_text_export_round_trip_preserves_values(spark, tmp_path, write, read):
    texts = [
        *NAMES,
        *COLORS,
        '"',
        '""',
        "\\",
        '\\"',
        "\r",
        "\n",
        "#",
        "null",
        " ",
        "a\0b",
    ]
    df = create_df(spark, list(enumerate(texts)), "number int, text string")
    path = str(tmp_path / "export")
    write(df, path)
    assert collect_as_map(read(spark, path, df.schema)) == dict(enumerate(texts))
    with pytest.raises(Exception, match="already exists"):
        write(df, path)


def test_folder_topic_round_trip_preserves_records(spark, odd_dir, tmp_path):
    sent_df = read_table(spark, odd_dir, "sent_records")
    topic = FolderTopic(spark, str(tmp_path))
    for batch_df in split_into_deliveries(
        as_messages(sent_df, F.col("sent_id"), F.col("sent_ts")), 3
    ):
        topic.publish(batch_df)
    received_df = decode(topic.read()).select("msg_id", *CONTENT_COLUMNS)
    assert collect_row_counts(received_df) == collect_row_counts(
        sent_df.select("sent_id", *CONTENT_COLUMNS)
    )


def test_kafka_message_id_is_derived_from_partition_and_offset(spark):
    timestamp = at(0.25).replace(tzinfo=UTC)
    positions = [(0, 1), (1, 0), (0, 1), (11, 2**40)]
    kafka_df = create_df(
        spark,
        [(*position, timestamp, b"{}") for position in positions],
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    assert collect_row_counts(from_kafka(kafka_df)) == Counter(
        (offset * 65_536 + partition, partition, offset, at(0.25), b"{}")
        for partition, offset in positions
    )


@pytest.mark.parametrize(
    ("method", "entry_point"), [("read", "read"), ("stream", "readStream")]
)
def test_kafka_reads_from_earliest_offset(spark, method, entry_point):
    session = MagicMock(sparkContext=spark.sparkContext)
    reader = getattr(session, entry_point)
    reader.format.return_value = reader.options.return_value = (
        reader.option.return_value
    ) = reader
    schema = "partition int, offset long, timestamp timestamp, value binary"
    reader.load.return_value = create_df(spark, [(3, 0, None, b"{}")], schema)
    topic = KafkaTopic(session, "broker:9092", "patients", 500, options={"a": "b"})
    assert collect_as_map(getattr(topic, method)().select("msg_id", "payload")) == {
        3: b"{}"
    }
    reader.format.assert_called_once_with("kafka")
    assert reader.options.call_args.kwargs == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "patients",
        "startingOffsets": "earliest",
        "minPartitions": "4",
        "a": "b",
    }
    rate_limits = [call.args for call in reader.option.call_args_list]
    assert rate_limits == (
        [("maxOffsetsPerTrigger", 500)] if method == "stream" else []
    )


def test_kafka_publish_writes_only_payloads(spark):
    messages_df = MagicMock()
    KafkaTopic(spark, "broker:9092", "patients").publish(messages_df)
    assert create_df(spark, [], MESSAGES_SCHEMA).select(
        *messages_df.select.call_args.args
    ).columns == ["value"]
    format_mock = messages_df.select.return_value.write.format
    format_mock.assert_called_once_with("kafka")
    options_mock = format_mock.return_value.options
    options_mock.assert_called_once_with(
        topic="patients", **{"kafka.bootstrap.servers": "broker:9092"}
    )
    options_mock.return_value.save.assert_called_once_with()


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="batch_log"):
        read_table(spark, str(tmp_path), "batch_log")


def test_connection_settings_are_read_from_environment(spark):
    # The URL and credentials are dummy values for this test.
    environment = {
        "CLOAKROOM_JDBC_URL": "jdbc:postgresql://db/test",
        "CLOAKROOM_JDBC_USER": "test",
    }
    with pytest.raises(MissingSettingsError, match="set CLOAKROOM_JDBC_PASSWORD"):
        Database.from_environment(spark, environment)
    environment["CLOAKROOM_JDBC_PASSWORD"] = "test"
    assert Database.from_environment(spark, environment).dialect == POSTGRESQL


def test_database_registry_lookup_uses_exact_match(spark, database):
    identities = [(name, dob) for name in NAMES for dob in DATES]
    entries = [(*identity, patient_id(i)) for i, identity in enumerate(identities)]
    for _ in range(2):
        DatabaseRegistry(database).append(
            create_df(spark, entries + entries[:9], REGISTRY_SCHEMA)
        )
    registry = DatabaseRegistry(database)
    assert collect_row_counts(registry.read()) == Counter(entries)

    lookup_keys = [
        *identities[::2],
        *identities[::4],
        ("Ada Park  ", DATES[0]),
        (None, DATES[0]),
        ("", None),
    ]
    matched_df = registry.entries_for(
        create_df(spark, lookup_keys, "name string, dob date")
    )
    assert collect_row_counts(matched_df) == Counter(entries[::2])


def test_database_registry_rejects_second_id_for_same_identity(spark, database):
    ada = ("Ada", date(1990, 1, 2))
    bo = ("Bo", date(1990, 1, 2))
    registry = DatabaseRegistry(database)
    registry.append(create_df(spark, [(*ada, patient_id(1))], REGISTRY_SCHEMA))
    with pytest.raises(WriteConflictError):
        registry.append(
            create_df(
                spark, [(*bo, patient_id(2)), (*ada, patient_id(3))], REGISTRY_SCHEMA
            )
        )
    assert list(collect_row_counts(registry.read())) == [(*ada, patient_id(1))]


def test_database_public_store_upserts_by_id(spark, database):
    public_store = DatabasePublicStore(database)
    first_batch = {patient_id(i): color for i, color in enumerate(COLORS)}
    second_batch = {patient_id(i): color for i, color in enumerate(COLORS, start=3)}
    third_batch = {
        uuid: {None: "", "": None}.get(color, f"{color} ")
        for uuid, color in second_batch.items()
    }
    for batch in (first_batch, second_batch, third_batch):
        public_store.upsert(create_df(spark, [*batch.items()] * 2, PUBLIC_SCHEMA))
        assert collect_as_map(public_store.read()) == first_batch | batch


def test_rejects_sql_injection_in_table_name(database):
    with pytest.raises(ValueError, match="not a plain table name"):
        DatabasePublicStore(database, "public_records; --")
