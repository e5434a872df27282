import hmac
import statistics
import unicodedata
from datetime import date, datetime
from uuid import UUID

import pytest
from pyspark.sql import functions as F

from cloakroom.functions.agreement import classify_date_match, name_agreement
from cloakroom.functions.draws import is_sampled, laplace_noise
from cloakroom.functions.ids import (
    hmac_sha256,
    decode_identity,
    encode_identity,
    new_uuid,
)
from cloakroom.functions.names import tokenize_name, plain_name, trigrams
from cloakroom.functions.payloads import parse_date
from cloakroom.functions.times import micros_between, period_start
from cloakroom.operators.records import decode, validate
from cloakroom.schemas import MESSAGES_SCHEMA
from tests.odd_tables import DATES, NAMES
from tests.support import (
    create_df,
    collect_as_map,
    raw_message,
    collect_records,
    collect_row_counts,
)

VALUE = "value"


def evaluate(spark, expression, values, value_type="string"):
    df = create_df(spark, [(value,) for value in values], f"{VALUE} {value_type}")
    return [
        row["result"] for row in collect_records(df.select(expression.alias("result")))
    ]


@pytest.fixture
def people(spark):
    return create_df(
        spark, [(name, dob) for name in NAMES for dob in DATES], "name string, dob date"
    )


@pytest.mark.parametrize("key", [b"short", b"\x01" * 64, b"longer than a block " * 5])
def test_hmac_matches_standard_library(spark, key):
    expected = [hmac.new(key, name.encode(), "sha256").hexdigest() for name in NAMES]
    assert evaluate(spark, hmac_sha256(F.col(VALUE), key), NAMES) == expected


def test_query_plan_does_not_expose_secret_key(people, capsys):
    people.select(new_uuid(b"\x01" * 64)).explain(extended=True)
    plan = capsys.readouterr().out.lower()
    assert "sha2" in plan
    assert not any(byte * 8 in plan for byte in ("01", "37", "5d"))


def test_random_ids_are_unique_per_identity_and_differ_between_calls(people):
    with_ids_df = people.union(people).withColumn("uuid", new_uuid())
    ids = {uuid for _, _, uuid in collect_row_counts(with_ids_df)}
    assert len(ids) == people.count()
    assert {UUID(uuid).version for uuid in ids} == {4}
    assert collect_row_counts(with_ids_df.repartition(3)) == collect_row_counts(
        with_ids_df
    )
    assert ids.isdisjoint(
        uuid for (uuid,) in collect_row_counts(people.select(new_uuid()))
    )


def test_identity_encoding_round_trips(people):
    encoded = encode_identity(F.col("name"), F.col("dob"))
    assert collect_row_counts(
        people.select(*decode_identity(encoded))
    ) == collect_row_counts(people)


def test_date_parsing_is_strict(spark):
    valid = {
        "1990-01-02": date(1990, 1, 2),
        "0001-01-01": date.min,
        "2024-02-29": date(2024, 2, 29),
    }
    invalid = [
        "1990-1-2",
        "2023-02-29",
        "0000-01-01",
        " 1990-01-02",
        "1990-01-02\n",
        "1990",
        None,
    ]
    invalid += ["1990-01-02T03:04:05", "１990-01-02", "01/02/1990"]
    parsed = evaluate(spark, parse_date(F.col(VALUE)), [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_custom_date_formats(spark):
    parsed = parse_date(F.col(VALUE), ["dd.MM.yyyy"])
    assert evaluate(spark, parsed, ["02.01.1990", "02x01x1990"]) == [
        date(1990, 1, 2),
        None,
    ]
    with pytest.raises(ValueError, match="yyyy, MM and dd"):
        parse_date(F.col(VALUE), ["yy-MM-dd"])


def test_non_string_values_decode_as_compact_json(spark):
    payload = b'{"DOB": "1990-01-02", "n\\u0061me": {"given": [1, true]}, "favorite_color": 42}'
    [row] = collect_records(
        decode(create_df(spark, [raw_message(1, payload)], MESSAGES_SCHEMA))
    )
    assert (row["name"], row["favorite_color"]) == ('{"given":[1,true]}', "42")


def test_validation_reports_first_matching_rejection_reason(spark):
    # The invalid payloads are intentional test inputs.
    reasons = {
        None: "malformed_json",
        b'{"name": "\xff", "DOB": "1990-01-02"}': "malformed_json",
        b'{"name": "Ada", "DOB": "1990-01-02"': "malformed_json",
        b'{"Name": "Ada", "DOB": "soon"}': "missing_name",
        b'{"name": "Ada", "favorite_color": "sixteen letters!"}': "missing_dob",
        b'{"name": "Ada", "DOB": "", "favorite_color": "sixteen letters!"}': "invalid_dob",
        b'{"name":"","DOB":"1990-01-02","favorite_color":"sixteen letters!"}': "color_too_long",
        b'{"name": "", "DOB": "2990-01-02", "favorite_color": "fifteen letters"}': None,
        b'{"name": "Ada", "DOB": "1990-01-02", "_unparsed": "an ordinary extra key"}': None,
    }
    messages_df = create_df(
        spark,
        [raw_message(*id_and_payload) for id_and_payload in enumerate(reasons)],
        MESSAGES_SCHEMA,
    )
    assert collect_as_map(validate(messages_df).select("payload", "reason")) == reasons


def test_name_normalization(spark):
    def normalize(name):
        decomposed = unicodedata.normalize("NFD", name.lower())
        return " ".join(
            "".join(c for c in decomposed if unicodedata.category(c) != "Mn").split()
        )

    names = [*NAMES, "İlker", "김민", "\tSØREN\r\nÅs "]
    assert evaluate(spark, plain_name(F.col(VALUE)), names) == [
        normalize(name) for name in names
    ]


def test_trigrams_count_code_points(spark):
    expected = [{name[i : i + 3] for i in range(len(name) - 2)} for name in NAMES]
    actual = evaluate(spark, trigrams(F.col(VALUE)), NAMES)
    assert [sorted(grams) for grams in actual] == [sorted(grams) for grams in expected]


def test_name_agreement(spark):
    levels = {
        "Dr. PARK, Ada": "same",
        "Ada J. Park": "same",
        "Ada Perk": "one_edit",
        "Ada Prak": "two_edits",
        "Ada Marie Park": "contained",
        "Ada": "different",
    }
    level = name_agreement(
        tokenize_name(F.col(VALUE)), tokenize_name(F.lit("Ada Park"))
    )
    assert evaluate(spark, level, levels) == list(levels.values())


def test_date_agreement(spark):
    levels = {
        date(1990, 1, 2): "same",
        date(1990, 2, 1): "swapped",
        date(2090, 1, 2): "century",
        date(1990, 1, 31): "different",
    }
    level = classify_date_match(F.col(VALUE), F.lit(date(1990, 1, 2)))
    assert evaluate(spark, level, levels, "date") == list(levels.values())


def test_time_arithmetic_ignores_daylight_saving(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 59, 999_999)
    timestamps = [dst_gap_ts, datetime(1969, 12, 31, 23, 59, 59, 500_000)]
    minute_start = period_start(F.col(VALUE), 60)
    assert evaluate(spark, minute_start, timestamps, "timestamp_ntz") == [
        ts.replace(second=0, microsecond=0) for ts in timestamps
    ]
    elapsed = micros_between(minute_start, F.col(VALUE))
    assert evaluate(spark, elapsed, timestamps, "timestamp_ntz") == [
        59_999_999,
        59_500_000,
    ]


def test_sampling_depends_on_seed_not_partitioning(spark):
    def sample_keys(n_partitions, seed):
        keys_df = spark.range(0, 4_000, 1, n_partitions)
        return collect_row_counts(keys_df.where(is_sampled(F.col("id"), 0.25, seed)))

    assert sample_keys(1, seed=1) == sample_keys(5, seed=1) != sample_keys(1, seed=2)
    assert 900 < len(sample_keys(1, seed=1)) < 1_100


def test_laplace_noise_has_expected_scale(spark):
    noise_df = spark.range(20_000).select(
        laplace_noise(F.col("id").cast("string"), 2.0, b"test")
    )
    noise = [value for (value,) in collect_row_counts(noise_df).elements()]
    assert statistics.fmean(noise) == pytest.approx(0, abs=0.1)
    assert statistics.fmean(map(abs, noise)) == pytest.approx(2, rel=0.05)
    assert statistics.pvariance(noise) == pytest.approx(8, rel=0.1)
