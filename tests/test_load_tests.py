from collections import Counter
from datetime import date
from inspect import signature

import pytest

from cloakroom.loadtest import timing
from cloakroom.loadtest.end_to_end import load_test_round_trip
from cloakroom.loadtest.loads import generate_load_records, split_records_in_half
from cloakroom.loadtest.timing import load_test_timed
from cloakroom.sources.inputs import read_table
from cloakroom.sources.synthetic import generate_synthetic_patients
from tests.odd_tables import TABLES
from tests.support import collect_records, collect_row_counts, settings, write_tables

SENT_RECORDS = TABLES["sent_records"]
VALID_SENT_RECORDS = [
    (sent_ts, sent_id, (name, dob), color)
    for sent_id, _, sent_ts, name, dob, color in SENT_RECORDS
    if name is not None and dob is not None and len(color or "") <= 15
]


def test_synthetic_patients_are_unique_with_uniform_age_distribution(spark, odd_dir):
    colors_df = read_table(spark, odd_dir, "color_catalog")
    today = date(2024, 1, 31)
    ids, names, dobs, colors = zip(
        *collect_row_counts(generate_synthetic_patients(colors_df, 50_000, today))
    )
    assert sorted(ids) == list(range(50_000))
    assert len(set(zip(names, dobs))) == 50_000
    assert all(len(name.split(" ")) == 2 for name in names)
    assert set(colors) == {color for color, _ in TABLES["color_catalog"]}
    age_counts = Counter(today.year - dob.year - (dob.month > 1) for dob in dobs)
    assert age_counts == dict.fromkeys(range(91), pytest.approx(50_000 / 91, rel=0.2))


def test_generated_records_depend_only_on_seed(spark, odd_dir):
    records = collect_row_counts(generate_load_records(spark, odd_dir))
    assert len(records) == len(SENT_RECORDS)
    with settings(spark, {"spark.sql.leafNodeDefaultParallelism": 7}):
        assert collect_row_counts(generate_load_records(spark, odd_dir)) == records
    assert (
        collect_row_counts(generate_load_records(spark, odd_dir, seed=1))
        .keys()
        .isdisjoint(records)
    )


def test_split_is_balanced_and_independent_of_file_layout(spark, odd_dir, tmp_path):
    split_rows = collect_row_counts(split_records_in_half(spark, odd_dir))
    assert Counter(row[:4] for row in split_rows) == Counter(
        (row[0], *row[3:]) for row in SENT_RECORDS
    )
    assert (
        0.35
        < sum(is_selected for *_, is_selected in split_rows) / len(SENT_RECORDS)
        < 0.65
    )
    for chunk in SENT_RECORDS[::-2], SENT_RECORDS[-2::-2]:
        write_tables(tmp_path, sent_records=chunk)
    assert collect_row_counts(split_records_in_half(spark, str(tmp_path))) == split_rows


def test_round_trip_returns_latest_color_for_each_valid_patient(spark, odd_dir):
    sent_counts = Counter(identity for _, _, identity, _ in VALID_SENT_RECORDS)
    latest_colors = {
        identity: color for _, _, identity, color in sorted(VALID_SENT_RECORDS)
    }
    result_df = load_test_round_trip(spark, odd_dir)
    assert collect_row_counts(result_df.drop("preregistered")) == Counter(
        (*identity, n, True, True, True, latest_colors[identity])
        for identity, n in sent_counts.items()
    )
    assert len(collect_row_counts(result_df.select("preregistered"))) == 2


@pytest.mark.parametrize(
    ("min_records", "n_passes"), [(0, 1), (2 * len(SENT_RECORDS) + 1, 3)]
)
def test_timed_load_stores_valid_records_and_reports_consistent_metrics(
    spark, odd_dir, min_records, n_passes
):
    [result] = collect_records(load_test_timed(spark, odd_dir, min_records=min_records))
    assert (result["n_sent"], result["n_stored"]) == (
        n_passes * len(SENT_RECORDS),
        n_passes * len(VALID_SENT_RECORDS),
    )
    total_seconds = result["send_seconds"] + result["settle_seconds"]
    assert result["records_per_minute"] == pytest.approx(
        60 * result["n_sent"] / total_seconds
    )
    # Timings have microsecond precision, so round the sum to remove floating-point error.
    assert (
        0
        < result["p50_delay_seconds"]
        <= result["max_delay_seconds"]
        <= round(total_seconds, 6)
    )

    registered = {(name, dob) for name, dob, _ in TABLES["identity_registry"]}
    n_variants = result["n_new_people"] - len(
        {identity for _, _, identity, _ in VALID_SENT_RECORDS} - registered
    )
    assert n_variants == 0 if n_passes == 1 else n_variants > 20


def test_load_below_full_volume_fails_regardless_of_speed(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(timing, "ACCEPTANCE_SECONDS", 3_600)
    monkeypatch.setattr(timing, "LATENCY_SECONDS", 3_600)
    check_columns = ["is_full_volume", "latency_met", "sent_and_settled_in_time"]
    assert signature(load_test_timed).parameters["min_records"].default == 1_000_000
    for full_volume, should_pass in (len(SENT_RECORDS) + 1, False), (
        len(SENT_RECORDS),
        True,
    ):
        monkeypatch.setattr(timing, "RECORDS_PER_MINUTE", full_volume)
        result_df = load_test_timed(spark, odd_dir, min_records=0).select(
            *check_columns
        )
        assert list(result_df.first()) == [should_pass] * 3
