"""Test that approximate and randomized jobs stay within their documented error bounds."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from cloakroom.plans.history.daily import approx_distinct_patients
from cloakroom.plans.intake.messages import decode_messages
from cloakroom.plans.linkage.suggestions import approx_nearest_name
from cloakroom.plans.operations.latency import approx_latency_percentiles
from cloakroom.plans.operations.topic import approx_heavy_hitter_identities
from cloakroom.plans.privacy.releases import noisy_color_counts
from cloakroom.plans.registry.screening import approx_registry_membership
from cloakroom.statements import sql_for
from tests.brute_force import trigram_similarity
from tests.support import (
    get_parquet_mtimes,
    collect_as_map,
    message,
    collect_row_counts,
    run_sql,
    write_tables,
)


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def select(statement, data_dir):
    return [tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()]


def accepted_deliveries(data_dir):
    return Counter(
        (name, dob)
        for _, _, name, _, dob, color in select(sql_for(decode_messages), data_dir)
        if name is not None and dob is not None and len(color or "") <= 15
    )


def test_distinct_patients(spark, data_dir):
    records_by_day = defaultdict(dict)
    for ts, msg_id, uuid in select(
        "SELECT ingest_ts, msg_id, uuid FROM master_records", data_dir
    ):
        records_by_day[ts.date()][msg_id] = uuid

    def approx_patient_count(days):
        patients = {
            uuid for day in days for uuid in records_by_day.get(day, {}).values()
        }
        return pytest.approx(len(patients), rel=0.02)

    result = sorted(
        collect_row_counts(approx_distinct_patients(spark, data_dir)).elements()
    )
    assert result == [
        (
            day,
            len(records_by_day[day]),
            approx_patient_count([day]),
            approx_patient_count([day - timedelta(days_ago) for days_ago in range(7)]),
        )
        for day in sorted(records_by_day)
    ]


def test_latency_percentiles(spark, data_dir):
    latencies = defaultdict(list)
    records = select(
        "SELECT DISTINCT msg_id, ingest_ts, stored_ts FROM master_records", data_dir
    )
    for _, ingest_ts, stored_ts in records:
        latencies[stored_ts.date()].append(
            (stored_ts - ingest_ts) // timedelta(microseconds=1)
        )

    result = collect_row_counts(approx_latency_percentiles(spark, data_dir))
    assert {row[:2] for row in result} == {
        (day, len(values)) for day, values in latencies.items()
    }
    for day, n, *estimates in result:
        sorted_latencies = sorted(latencies[day])
        for quantile, estimate in zip([0.5, 0.95, 0.99], estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n) + 1, n)
            assert (
                sorted_latencies[min_rank - 1]
                <= estimate
                <= sorted_latencies[max_rank - 1]
            )


def test_heavy_hitter_identities(spark, data_dir):
    counts = accepted_deliveries(data_dir)
    total = counts.total()
    estimates = {
        row[:2]: row[2]
        for row in collect_row_counts(approx_heavy_hitter_identities(spark, data_dir))
    }
    assert estimates.keys() >= {
        identity for identity, n in counts.items() if n >= 0.005 * total
    }
    for identity, estimate in estimates.items():
        assert counts[identity] >= 0.004 * total
        assert estimate == pytest.approx(counts[identity], abs=0.001 * total)


def test_registry_membership_has_no_false_negatives(spark, data_dir):
    registered = set(select("SELECT name, dob FROM identity_registry", data_dir))
    membership = {
        row[:2]: row[2]
        for row in collect_row_counts(approx_registry_membership(spark, data_dir))
    }
    assert membership.keys() == accepted_deliveries(data_dir).keys()
    assert all(membership[identity] for identity in membership.keys() & registered)


def test_registry_summary_is_compact_with_low_false_positive_rate(spark, tmp_path):
    n_people = 10_000
    data_dir = write_tables(
        tmp_path / "data",
        identity_registry=[
            (f"Known {n}", date(1990, 1, 2), "id") for n in range(n_people)
        ],
        patient_messages=[message(n, f"New {n}", None) for n in range(n_people)],
    )
    membership_df = approx_registry_membership(
        spark, data_dir, str(tmp_path / "summary")
    )
    assert membership_df.where("maybe_known").count() < 0.005 * n_people
    summary_bytes = b"".join(
        path.read_bytes() for path in get_parquet_mtimes(tmp_path / "summary")
    )
    assert len(summary_bytes) < 3 * n_people
    assert b"Known" not in summary_bytes


def test_nearest_names(spark, data_dir):
    names = {name for (name,) in select("SELECT name FROM identity_registry", data_dir)}
    unmatched_lookups = select(
        "SELECT request_id, name FROM access_requests ANTI JOIN identity_registry USING (name, dob)"
        " WHERE kind = 'lookup' AND name IS NOT NULL",
        data_dir,
    )
    result = sorted(collect_row_counts(approx_nearest_name(spark, data_dir)).elements())
    requested_names = dict(unmatched_lookups)
    recall_hits = []
    assert [row[0] for row in result] == sorted(requested_names)
    for request_id, match, similarity in result:
        name = requested_names[request_id]
        if match is not None:
            assert match in names
            assert 0.6 <= similarity == pytest.approx(trigram_similarity(name, match))
        if (
            best_score := max(
                trigram_similarity(name, candidate) for candidate in names
            )
        ) >= 0.6:
            recall_hits.append(match is not None and similarity >= best_score - 0.05)
    assert statistics.fmean(recall_hits) >= 0.95


def test_noisy_counts(spark, tmp_path):
    colors = [f"Shade {number}" for number in range(2_000)]
    public_colors = [*colors[:1] * 100, *colors[1:500], None, "shade 0", "Shade 0 "] * 3
    data_dir = write_tables(
        tmp_path,
        color_catalog=[(color, "gray") for color in colors],
        public_records=[
            (str(number), color) for number, color in enumerate(public_colors)
        ],
    )
    release_df = noisy_color_counts(spark, data_dir).drop("color_family")
    noisy_counts = collect_as_map(release_df)
    true_counts = Counter(public_colors)
    assert noisy_counts.keys() == set(colors)
    errors = [abs(noisy_counts[color] - true_counts[color]) for color in colors]
    assert statistics.fmean(errors) == pytest.approx(1, abs=0.15)
    assert max(errors) < 30
    assert collect_as_map(release_df) == noisy_counts
    assert (
        collect_as_map(noisy_color_counts(spark, data_dir).drop("color_family"))
        != noisy_counts
    )
