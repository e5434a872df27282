"""CLI for ingesting into and maintaining persistent stores, and running jobs on a data directory."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import SparkSession

from cloakroom import catalog
from cloakroom.loadtest.end_to_end import smoke_test_ingest
from cloakroom.loadtest.timing import LoadProfile, benchmark_synthetic_load
from cloakroom.operators.identity import filter_requests_by_kind
from cloakroom.plans.consistency.public_store import repair_public
from cloakroom.plans.history.compaction import compact_by_day
from cloakroom.plans.intake.backfill import (
    RELAXED_RULES,
    backfill,
    reprocess_quarantined,
)
from cloakroom.plans.privacy.erasure import erase
from cloakroom.plans.registry.loading import preregister, restore_lost_identities
from cloakroom.runtime.session import build_session
from cloakroom.schemas import STORE_TABLES
from cloakroom.sources.database import Database, MissingSettingsError
from cloakroom.sources.inputs import read_table
from cloakroom.sources.stores import Stores, copy_missing_tables
from cloakroom.sources.topics import FolderTopic, KafkaTopic, Topic
from cloakroom.streaming.ingest.job import ingest_job
from cloakroom.streaming.runner import DEFAULT_INTERVAL
from cloakroom.targets import ACCEPTANCE_SECONDS, RECORD_BYTES, RECORDS_PER_MINUTE

_DATABASE_HELP = (
    "keep registry and public store in the database that CLOAKROOM_JDBC_URL names"
)
_KEY_HELP = "environment variable that holds the key in hex"

_WARM_UP_RECORDS = 50_000


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cloakroom").setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except (MissingSettingsError, FileNotFoundError) as error:
        raise SystemExit(f"cloakroom: {error}") from None


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest a stream of messages into the stores."""
    stores = _open_validated_stores(spark, args)
    messages = _open_topic(spark, args).stream()
    job = ingest_job(messages, stores, args.checkpoint_dir, keep_log=args.batch_log)
    if args.catch_up:
        job.catch_up()
    else:
        job.start(args.interval).awaitTermination()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the stores from a Parquet message archive, using deterministic IDs."""
    backfill(
        FolderTopic(spark, args.archive).read(),
        _open_validated_stores(spark, args),
        args.secret_key,
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reprocess quarantined records with relaxed validation rules."""
    stores = _open_validated_stores(spark, args)
    overrides = {
        "max_color_length": args.max_color_length,
        "date_formats": tuple(args.date_formats),
    }
    reprocess_quarantined(stores, replace(stores.rules, **overrides))


def _take_over(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize new stores from a data directory's registry, audit records and public rows."""
    copy_missing_tables(_open_stores(spark, args), args.data_dir, STORE_TABLES)


def _preregister(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load preregistrations from a data directory into the registry."""
    entries = read_table(spark, args.data_dir, "preregistrations")
    print(
        f"{preregister(_open_validated_stores(spark, args).registry, entries)} identities inserted"
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile the registry and the public store with the audit store."""
    stores = _open_stores(spark, args)
    n_restored = restore_lost_identities(stores.registry, stores.master.read())
    changes = repair_public(stores.public, stores.master.read(), stores.registry.read())
    print(f"{n_restored} identities restored, {changes.count()} public rows changed")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the audit store by day and every other Parquet store into a single directory."""
    stores = _open_validated_stores(spark, args)
    compact_by_day(stores.master)
    for table in stores.parquet_tables():
        if table is not stores.master:
            table.compact()
    print(
        "These folders can go once running reads have ended:", *stores.purge(), sep="\n"
    )


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process the erasure requests in a data directory."""
    requests = filter_requests_by_kind(
        read_table(spark, args.data_dir, "access_requests"), "erase"
    )
    if stale_dirs := erase(_open_validated_stores(spark, args), requests):
        print(
            "The erasure is complete once these folders are removed:",
            *stale_dirs,
            sep="\n",
        )


def _smoke_test(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send synthetic patient records to a running ingest job and verify that they all arrive."""
    failed = smoke_test_ingest(
        _open_topic(spark, args),
        _open_validated_stores(spark, args),
        args.records,
        args.wait,
    )
    if n_failed := failed.count():
        raise SystemExit(
            f"cloakroom: {n_failed} of {args.records} people did not arrive in time"
        )
    print(f"all {args.records} people arrived")


def _load_test(spark: SparkSession, args: argparse.Namespace) -> None:
    """Benchmark ingestion of synthetic records into temporary stores."""
    # Warm up with a small load, since a deployed job has already loaded and compiled its code.
    profile = LoadProfile(
        args.padding_bytes, args.paced, compressible=not args.random_padding
    )
    benchmark_synthetic_load(spark, min(args.records, _WARM_UP_RECORDS), profile)
    result = benchmark_synthetic_load(spark, args.records, profile).first()
    for metric, value in result.asDict().items():
        print(f"{metric:20} {value}")
    if result.n_stored < result.n_sent:
        raise SystemExit("cloakroom: the load test lost records")
    if not result.is_full_volume:
        raise SystemExit(
            "cloakroom: a load of less than a million full-size records cannot pass"
        )
    if not result.sent_and_settled_in_time:
        raise SystemExit("cloakroom: the load was not stored in time")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one job on the tables in a data directory."""
    option_names = [option.name for option in catalog.options(args.job)]
    job_kwargs = {name: getattr(args, name) for name in option_names if name in args}
    if "database" in job_kwargs:
        job_kwargs["database"] = Database.from_environment(spark)
    result = args.job(spark, args.data_dir, **job_kwargs)
    if args.save:
        result.write.parquet(args.save)
    elif args.show:
        result.show(args.show, truncate=False)
    else:
        # Many results contain patient PII, so rows are printed only on request.
        print(f"{result.count()} rows of {', '.join(result.columns)}")


def _open_validated_stores(spark: SparkSession, args: argparse.Namespace) -> Stores:
    """Open the stores, failing if there are audit records but no registry.

    Continuing with the wrong registry would assign every known patient a second ID.
    """
    stores = _open_stores(spark, args)
    if not stores.registry.is_written() and not stores.master.read().isEmpty():
        raise MissingSettingsError(
            "there are audit records but no registry; check --database or repair"
        )
    return stores


def _open_stores(spark: SparkSession, args: argparse.Namespace) -> Stores:
    stores = Stores.open(spark, args.private_dir, args.public_dir)
    if not args.database:
        return stores
    database = Database.from_environment(spark)
    return stores.in_database(database, args.registry_table, args.public_table)


def _open_topic(spark: SparkSession, args: argparse.Namespace) -> Topic:
    if args.kafka:
        return KafkaTopic(spark, *args.kafka, options=dict(args.kafka_option))
    return FolderTopic(spark, args.folder)


def _read_key_from_env(variable: str) -> bytes:
    """Read a hex key from an environment variable to avoid exposing it on the command line."""
    try:
        return bytes.fromhex(os.environ[variable])
    except (KeyError, ValueError):
        raise argparse.ArgumentTypeError(
            "name a variable that holds the key in hex"
        ) from None


# Parsers for job option values, keyed by the parameter's type annotation.
_CONVERTERS: dict[object, Callable[[str], object]] = {
    int: int,
    float: float,
    str: str,
    str | None: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _add_data_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "data_dir", help="folders of tables or of stores, separated by commas"
    )


def _add_store_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--private-dir", required=True, help="registry, audit store, quarantine"
    )
    parser.add_argument("--public-dir", required=True, help="the store for analysts")
    parser.add_argument("--database", action="store_true", help=_DATABASE_HELP)
    parser.add_argument("--registry-table", default="identity_registry")
    parser.add_argument("--public-table", default="public_records")


def _add_topic_options(parser: argparse.ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka", nargs=2, metavar=("SERVERS", "TOPIC"))
    source.add_argument(
        "--folder", help="folder in which Parquet files of messages arrive"
    )
    parser.add_argument(
        "--kafka-option", nargs=2, metavar=("KEY", "VALUE"), action="append", default=[]
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cloakroom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(command=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    ingest_parser = add_command(
        "ingest", _ingest, _add_topic_options, _add_store_options
    )
    ingest_parser.add_argument("--interval", default=DEFAULT_INTERVAL)
    ingest_parser.add_argument(
        "--checkpoint-dir", help="default: with the private stores"
    )
    ingest_parser.add_argument(
        "--batch-log", action="store_true", help="log every attempt in a table"
    )
    ingest_parser.add_argument(
        "--catch-up", action="store_true", help="stop when nothing is waiting"
    )

    backfill_parser = add_command("backfill", _backfill, _add_store_options)
    backfill_parser.add_argument("archive")
    backfill_parser.add_argument(
        "--secret-key",
        type=_read_key_from_env,
        required=True,
        metavar="VARIABLE",
        help=_KEY_HELP,
    )

    replay_parser = add_command("replay", _replay, _add_store_options)
    replay_parser.add_argument(
        "--max-color-length", type=int, default=RELAXED_RULES.max_color_length
    )
    replay_parser.add_argument(
        "--date-formats", nargs="+", default=RELAXED_RULES.date_formats
    )

    add_command("take-over", _take_over, _add_data_options, _add_store_options)
    add_command("preregister", _preregister, _add_data_options, _add_store_options)
    add_command("repair", _repair, _add_store_options)
    add_command("compact", _compact, _add_store_options)
    add_command("erase", _erase, _add_data_options, _add_store_options)

    smoke_test_parser = add_command(
        "smoke-test", _smoke_test, _add_topic_options, _add_store_options
    )
    smoke_test_parser.add_argument("--records", type=int, default=10)
    smoke_test_parser.add_argument(
        "--wait", type=float, default=ACCEPTANCE_SECONDS, metavar="SECONDS"
    )

    load_test_parser = add_command("load-test", _load_test)
    load_test_parser.add_argument("--records", type=int, default=RECORDS_PER_MINUTE)
    load_test_parser.add_argument("--padding-bytes", type=int, default=RECORD_BYTES)
    load_test_parser.add_argument(
        "--paced", action="store_true", help="send at the target rate"
    )
    load_test_parser.add_argument(
        "--random-padding", action="store_true", help="needs 20 GB of disk"
    )

    job_subparsers = add_command("run", _run).add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in catalog.discover_jobs().items():
        job_parser = job_subparsers.add_parser(
            name, help=catalog.get_job_summary(job), description=job.__doc__
        )
        _add_job_options(job_parser, job)
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: catalog.Job) -> None:
    parser.set_defaults(job=job)
    _add_data_options(parser)
    output = parser.add_mutually_exclusive_group()
    output.add_argument(
        "--save", metavar="PATH", help="write the result as Parquet to a new path"
    )
    output.add_argument(
        "--show", type=int, metavar="ROWS", help="print this many result rows"
    )
    for option in catalog.options(job):
        flag = f"--{option.name.replace('_', '-')}"
        add_option = partial(parser.add_argument, flag, default=argparse.SUPPRESS)
        if option.name == "database":
            add_option(action="store_true", help=_DATABASE_HELP)
        elif option.annotation is bytes:
            # Require an explicit key because the jobs' default demo keys are not secret.
            add_option(
                type=_read_key_from_env,
                required=True,
                metavar="VARIABLE",
                help=_KEY_HELP,
            )
        elif option.annotation in _CONVERTERS:
            add_option(
                type=_CONVERTERS[option.annotation], help=f"default: {option.default}"
            )
