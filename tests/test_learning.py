"""Evaluate the ML jobs on held-out rows and on synthetic data with known ground truth."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from cloakroom.plans.linkage.matcher import (
    learn_identity_matcher,
    score_pairs,
    with_match_features,
)
from cloakroom.plans.linkage.unsupervised import (
    learn_agreement_weights,
    learn_registry_linkage,
)
from cloakroom.plans.operations.anomalies import learn_ingest_anomalies
from cloakroom.plans.operations.capacity import fit_duration, learn_batch_duration
from cloakroom.sources.inputs import read_table
from tests.odd_tables import TABLES
from tests.support import (
    create_df,
    collect_as_map,
    collect_records,
    collect_row_counts,
    write_tables,
)


@pytest.fixture(scope="module")
def planted_registry(spark, tmp_path_factory):
    """Write a synthetic registry with injected duplicates and `uuid` as the ground-truth ID.

    Different people can share a name, and a third have a placeholder birth date.
    """
    rng = random.Random(3)
    name_pool = [
        "".join(rng.choices("bdklmnrstaeiou", k=7)).title() for _ in range(120)
    ]
    entries = {}
    for person_id in range(3_000):
        given = rng.choice(name_pool[:60])
        family = rng.choice(name_pool[60:])
        dob = date(
            rng.randrange(1930, 2020), rng.randrange(1, 13), rng.randrange(1, 13)
        )
        identities = [(f"{given} {family}", dob)]
        if person_id % 3 == 0:
            identities = [
                (rng.choice(["", "Dr. "]) + f"{given} {family}", date(1900, 1, 1))
            ]
        elif person_id % 8 == 0:
            variants = [
                (f"{family.upper()}, {given}", dob),
                (f"{given} {family[:-1]}x", dob),
                (f"{given} Marie {family}", dob),
                (f"{given} {family}", date(dob.year, dob.day, dob.month)),
                (f"{given} {family}", dob.replace(year=dob.year + 100)),
            ]
            identities.append(rng.choice(variants))
        entries |= dict.fromkeys(identities, f"person {person_id}")
    registry = [(*identity, uuid) for identity, uuid in entries.items()]
    return write_tables(tmp_path_factory.mktemp("planted"), identity_registry=registry)


def find_matching_pairs(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(
            (row["name"], row["dob"])
        )
    return {
        pair for group in groups.values() for pair in itertools.combinations(group, 2)
    }


def test_linkage_has_high_precision_and_recall_on_injected_duplicates(
    spark, planted_registry
):
    linked_rows = collect_records(learn_registry_linkage(spark, planted_registry))
    predicted_pairs = find_matching_pairs(linked_rows, "person_name", "person_dob")
    true_pairs = find_matching_pairs(linked_rows, "uuid")
    assert len(predicted_pairs & true_pairs) >= 0.97 * len(true_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.97 * len(predicted_pairs)


def test_placeholder_birth_date_has_low_agreement_weight(spark, planted_registry):
    weights_df = learn_agreement_weights(spark, planted_registry).where(
        "name_agreement = 'same'"
    )
    dob_weights = collect_as_map(weights_df.select("dob_agreement", "dob_weight"))
    assert (
        dob_weights["same"]
        > dob_weights["swapped"]
        > 8
        > 2
        > dob_weights["placeholder"]
    )


def test_linkage_assigns_each_edge_case_entry_to_one_cluster(spark, odd_dir):
    linked_rows = collect_records(learn_registry_linkage(spark, odd_dir))
    entries = [(row["name"], row["dob"], row["uuid"]) for row in linked_rows]
    assert sorted(entries) == sorted(TABLES["identity_registry"])
    clusters = defaultdict(list)
    for row in linked_rows:
        clusters[row["person_name"], row["person_dob"], row["person_size"]].append(row)
    for (*canonical_identity, size), members in clusters.items():
        assert canonical_identity == min(
            [member["name"], member["dob"]] for member in members
        )
        assert size == len(members)
    assert all(
        row["person_size"] == 1 for row in linked_rows if not row["name"].strip()
    )


def test_matcher_is_accurate_on_held_out_pairs(spark, sample_dir):
    pairs_df = read_table(spark, sample_dir, "reviewed_pairs")
    held_out_df = learn_identity_matcher(spark, sample_dir).where("pair_role = 'test'")
    scored_rows = collect_records(held_out_df.join(pairs_df, "pair_id"))
    assert len(scored_rows) >= 200
    assert (
        statistics.fmean(row["predicted"] == row["same_person"] for row in scored_rows)
        >= 0.9
    )


def test_matcher_is_robust_to_label_noise(spark, tmp_path):
    rng = random.Random(5)
    pairs, true_labels = [], {}
    for pair_id in range(1_000):
        given, other_given, family = (
            "".join(rng.choices("bdklmnrstaeéou", k=6)) for _ in range(3)
        )
        dob = date(1950, 1, 1) + timedelta(rng.randrange(20_000))
        *other_identity, true_labels[pair_id] = rng.choice(
            [
                (f"{family.upper()}, {given}", dob, True),
                (f"{given} {family[1:]}", dob, True),
                (f"{other_given} {family}", dob, False),
                (
                    f"{given} {family}",
                    dob + timedelta(rng.randrange(400, 9_000)),
                    False,
                ),
                ("", dob, False),
            ]
        )
        noisy_label = true_labels[pair_id] != (rng.random() < 0.1)
        pairs.append(
            (
                pair_id,
                f"{given} {family}",
                dob,
                *other_identity,
                noisy_label if pair_id % 7 else None,
            )
        )

    result_df = learn_identity_matcher(
        spark, write_tables(tmp_path, reviewed_pairs=pairs)
    )
    predictions = collect_as_map(
        result_df.where("pair_role <> 'train'").select("pair_id", "predicted")
    )
    assert (
        statistics.fmean(
            predictions[pair_id] == true_labels[pair_id] for pair_id in predictions
        )
        >= 0.97
    )


def test_scores_are_symmetric_and_independent_of_held_out_labels(
    spark, odd_dir, tmp_path
):
    result_df = learn_identity_matcher(spark, odd_dir, str(tmp_path))
    scores = collect_as_map(result_df.select("pair_id", "score"))
    roles = collect_as_map(result_df.select("pair_id", "pair_role"))
    assert set(roles.values()) == {"train", "test", "unlabelled"}
    assert all(0 <= scores[pair[0]] <= 1 for pair in TABLES["reviewed_pairs"])

    altered_pairs = [
        (
            pair_id,
            *fields[2:],
            *fields[:2],
            not label if roles[pair_id] == "test" else label,
        )
        for pair_id, *fields, label in TABLES["reviewed_pairs"]
    ]
    altered_dir = write_tables(tmp_path / "altered", reviewed_pairs=altered_pairs)
    retrained_df = learn_identity_matcher(spark, altered_dir)
    assert collect_as_map(retrained_df.select("pair_id", "score")) == pytest.approx(
        scores
    )
    features_df = with_match_features(read_table(spark, altered_dir, "reviewed_pairs"))
    rescored_df = score_pairs(f"{tmp_path}/model", features_df)
    assert collect_as_map(rescored_df.select("pair_id", "score")) == pytest.approx(
        scores
    )


def test_duration_model_beats_median_baseline_on_held_out_batches(spark, sample_dir):
    batches = collect_records(learn_batch_duration(spark, sample_dir))
    baseline = statistics.median(
        row["seconds"] for row in batches if row["batch_role"] == "train"
    )
    held_out = [row for row in batches if row["batch_role"] == "test"]
    error = statistics.median(
        abs(row["seconds"] - row["predicted_seconds"]) for row in held_out
    )
    assert error <= 0.9 * statistics.median(
        abs(row["seconds"] - baseline) for row in held_out
    )


def test_batch_durations_use_last_attempt_if_finished(spark, odd_dir):
    last_attempts = {
        row[0]: row for row in sorted(TABLES["batch_log"], key=lambda row: row[:2])
    }
    expected = {
        (
            batch_id,
            len(
                {record for record in TABLES["master_records"] if record[3] == batch_id}
            ),
            (finish_ts - start_ts).total_seconds(),
            "train" if start_ts < datetime(2024, 1, 22) else "test",
        )
        for batch_id, start_ts, *_, finish_ts, _, _ in last_attempts.values()
        if finish_ts
    }
    result = sorted(
        collect_row_counts(learn_batch_duration(spark, odd_dir)), key=lambda row: row[1]
    )
    assert {row[:4] for row in result} == expected
    predictions = [0, *[row[4] for row in result], math.inf]
    assert predictions == sorted(predictions)


def test_duration_model_is_robust_to_stalled_batches(spark):
    batches = [
        (n, 0.5 + 0.001 * n + (900 if n % 7 == 0 else 0)) for n in range(1, 3_000)
    ]
    model = fit_duration(create_df(spark, batches, "n_records bigint, seconds double"))
    assert model.overhead_seconds == pytest.approx(0.5, rel=0.05)
    assert model.seconds_per_record == pytest.approx(0.001, rel=0.05)


def test_hourly_volumes_are_deduplicated_and_scores_are_finite(spark, odd_dir):
    scored_rows = collect_records(learn_ingest_anomalies(spark, odd_dir))
    volumes = {
        row["hour_start"]: row["observed"]
        for row in scored_rows
        if row["metric"] == "records"
    }
    assert Counter(volumes) == Counter(
        row[1].replace(minute=0, second=0, microsecond=0)
        for row in set(TABLES["master_records"])
    )
    assert 0 in volumes.values()
    assert all(
        math.isfinite(row["score"]) and row["expected"] >= 0 for row in scored_rows
    )


def test_detects_injected_anomalies_despite_weekly_seasonality(spark, tmp_path):
    burst_hour, outage_hour, slow_hour, influx_hour = (
        datetime(2024, 1, day, 14) for day in (9, 11, 16, 18)
    )
    outlier_ts = datetime(1970, 1, 1)
    records = [(-1, outlier_ts, outlier_ts, 0, "stray", "", date.min, None)]
    for hour in (datetime(2024, 1, 1) + timedelta(hours=n) for n in range(21 * 24)):
        baseline = (40 if 8 <= hour.hour < 18 else 10) // (
            2 if hour.weekday() >= 5 else 1
        )
        for n in range({burst_hour: 6 * baseline, outage_hour: 0}.get(hour, baseline)):
            stored_ts = hour + timedelta(seconds=60 if hour == slow_hour else 1)
            uuid = f"newcomer {n}" if hour == influx_hour else f"regular {n % 5}"
            records.append((len(records), hour, stored_ts, 0, uuid, "", date.min, None))

    data_dir = write_tables(tmp_path, master_records=records + records[:500])
    scored_df = learn_ingest_anomalies(spark, data_dir).where(
        "hour_start >= '2024-01-02'"
    )
    assert set(
        collect_row_counts(scored_df.where("is_anomaly").select("hour_start", "metric"))
    ) == {
        (burst_hour, "records"),
        (outage_hour, "records"),
        (outage_hour, "silent_hours"),
        (slow_hour, "delay_seconds"),
        (influx_hour, "new_patient_share"),
    }


def generate_bursty_traffic(
    output_dir, batches_per_hour, burst_hour=None, outage_hours=(), stall_hour=None
):
    """Write five weeks of randomly sized synthetic batches, plus one empty batch at day 90.

    Return the data directory and the set of hours that have a finished batch.
    """
    rng = np.random.default_rng(5)
    start_ts = datetime(2024, 1, 1)
    records, batches = [], []
    for hour_index in range(35 * 24):
        hour = start_ts + timedelta(hours=hour_index)
        n_batches = rng.poisson(
            batches_per_hour * (1.5 if 8 <= hour.hour < 20 else 0.5)
        )
        n_batches += {burst_hour: 20 + int(8 * batches_per_hour), stall_hour: 1}.get(
            hour_index, 0
        )
        for batch_size in rng.geometric(
            1 / 8, 0 if hour_index in outage_hours else n_batches
        ):
            seconds = (
                30
                if hour_index == stall_hour and hour != batches[-1][1]
                else rng.lognormal(0, 0.2)
            )
            finish_ts = hour + timedelta(seconds=seconds)
            batches.append((len(batches), hour, *[finish_ts] * 9, None, None))
            for patient in rng.integers(40, size=batch_size):
                records.append(
                    (len(records), hour, finish_ts, 0, str(patient), "", date.min, None)
                )
    outlier_ts = start_ts + timedelta(days=90)
    batches.append(
        (len(batches), outlier_ts, *[outlier_ts + timedelta(seconds=1)] * 9, None, None)
    )
    data_dir = write_tables(output_dir, master_records=records, batch_log=batches)
    return data_dir, {batch[1] for batch in batches}


def test_sparse_series_is_fully_scored_with_few_false_positives(spark, tmp_path):
    data_dir, logged_hours = generate_bursty_traffic(tmp_path, batches_per_hour=0.5)
    scored_rows = collect_records(learn_ingest_anomalies(spark, data_dir))
    metric_counts = Counter(row["metric"] for row in scored_rows)
    assert {
        row["hour_start"] for row in scored_rows if row["metric"] == "batch_seconds"
    } == logged_hours
    assert (
        metric_counts["delay_seconds"]
        == metric_counts["new_patient_share"]
        == len(logged_hours) - 1
    )
    assert (
        len({row["hour_start"] for row in scored_rows if row["is_anomaly"]})
        < 0.02 * metric_counts["records"]
    )


@pytest.mark.parametrize("batches_per_hour", [0.5, 5])
def test_detects_burst_stalled_batch_and_eight_day_outage(
    spark, tmp_path, batches_per_hour
):
    burst_hour = 100
    stall_hour = 250
    outage_hours = range(400, 400 + 8 * 24)
    data_dir, _ = generate_bursty_traffic(
        tmp_path, batches_per_hour, burst_hour, outage_hours, stall_hour
    )
    anomalies = {
        (
            row["metric"],
            (row["hour_start"] - datetime(2024, 1, 1)) // timedelta(hours=1),
        ): row
        for row in collect_records(
            learn_ingest_anomalies(spark, data_dir).where("is_anomaly")
        )
    }
    assert anomalies.keys() >= {("records", burst_hour), ("batch_seconds", stall_hour)}
    outage_durations = [
        row["observed"]
        for (metric, _), row in anomalies.items()
        if metric == "silent_hours"
    ]
    assert max(outage_durations) >= len(outage_hours)
    assert len({hour for _, hour in anomalies} - set(outage_hours)) < 0.02 * 35 * 24
