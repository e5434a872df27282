from datetime import date
from pathlib import Path

import pytest

import cloakroom
from cloakroom.catalog import discover_jobs
from cloakroom.cli import main
from cloakroom.schemas import MASTER_SCHEMA
from cloakroom.sources.inputs import read_table
from cloakroom.sources.stores import Stores
from tests.support import (
    at,
    create_df,
    collect_as_map,
    message,
    patient_id,
    write_tables,
)

DOB = date(1990, 1, 2)


@pytest.fixture
def store_options(tmp_path):
    return [
        "--private-dir",
        f"{tmp_path}/private",
        "--public-dir",
        f"{tmp_path}/public",
    ]


def test_store_lifecycle_end_to_end(
    spark, tmp_path, store_options, monkeypatch, capsys
):
    data_dir = write_tables(
        tmp_path / "data",
        identity_registry=[("Ada", DOB, patient_id(1))],
        public_records=[(patient_id(1), "Old"), (patient_id(9), "Orphan")],
        preregistrations=[(1, "Bo", DOB, patient_id(2))],
        patient_messages=[
            message(1, "Ada", "Red"),
            message(2, "Bo", "Teal", dob="01/02/1990"),
            message(3, "Cy", "Gold"),
        ],
        access_requests=[(1, at(0), 1, "erase", "Cy", DOB, None)],
    )
    archive_dir = write_tables(
        tmp_path / "old", patient_messages=[message(0, "Ada", "Older", -60)]
    )
    # Dummy key used only by this test.
    monkeypatch.setenv("TEST_KEY", "00ff")
    for command in (
        ["take-over", data_dir],
        ["preregister", data_dir],
        [
            "ingest",
            "--folder",
            f"{data_dir}/patient_messages.parquet",
            "--catch-up",
            "--batch-log",
        ],
        [
            "backfill",
            f"{archive_dir}/patient_messages.parquet",
            "--secret-key",
            "TEST_KEY",
        ],
        ["replay"],
        ["erase", data_dir],
        ["repair"],
        ["compact"],
    ):
        main([*command, *store_options])

    public_colors = collect_as_map(
        read_table(spark, f"{tmp_path}/public", "public_records")
    )
    assert public_colors == {patient_id(1): "Red", patient_id(2): "Teal"}
    assert (
        "The erasure is complete once these folders are removed"
        in capsys.readouterr().out
    )

    store_dirs = f"{tmp_path}/private,{tmp_path}/public"
    output_dir = f"{tmp_path}/saved"
    main(
        [
            "run",
            "snapshot_as_of",
            store_dirs,
            "--at",
            at(-1).isoformat(),
            "--save",
            output_dir,
        ]
    )
    snapshot_df = spark.read.parquet(output_dir)
    assert collect_as_map(snapshot_df.select("name", "favorite_color")) == {
        "Ada": "Older"
    }


def test_result_rows_are_printed_only_on_request(spark, odd_dir, capsys):
    main(["run", "snapshot_as_of", odd_dir])
    assert "Unknown Patient" not in capsys.readouterr().out
    main(["run", "snapshot_as_of", odd_dir, "--show", "100"])
    assert "Unknown Patient" in capsys.readouterr().out


def test_ingest_fails_when_master_records_have_no_registry(
    spark, tmp_path, store_options
):
    record = (1, at(0), at(0), 0, patient_id(1), "Ada", DOB, "Red")
    stores = Stores.under(spark, str(tmp_path))
    stores.take_over(master_records=create_df(spark, [record], MASTER_SCHEMA))
    with pytest.raises(SystemExit, match="no registry"):
        main(["ingest", "--folder", "unused", *store_options])
    main(["repair", *store_options])
    assert collect_as_map(stores.registry.read().drop("dob")) == {"Ada": patient_id(1)}


def test_release_requires_recipient_key(odd_dir, capsys):
    with pytest.raises(SystemExit):
        main(["run", "rekey_public_release", odd_dir])
    assert "required: --recipient-key" in capsys.readouterr().err


def test_job_guide_lists_every_job():
    guide = (Path(cloakroom.__file__).parent.parent / "docs" / "jobs.md").read_text(
        "utf-8"
    )
    assert [name for name in discover_jobs() if f"`{name}`" not in guide] == []
