"""Recovery drills: inject faults into the running ingest, let it recover, and audit the stores."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cloakroom.operators.identity import find_registered
from cloakroom.operators.records import extract_valid_records
from cloakroom.operators.skew import lookup_join
from cloakroom.plans.intake.report import BatchReport
from cloakroom.plans.registry.loading import preregister, proposed_entries
from cloakroom.runtime.workspace import materialize, create_temp_folder
from cloakroom.schemas import BATCH_STAGES, IDENTITY_COLUMNS
from cloakroom.sources.inputs import read_table
from cloakroom.sources.stores import (
    UncommittedWrite,
    PublicStore,
    Registry,
    RegistryTable,
    Stores,
    open_working_stores,
)
from cloakroom.sources.topics import TableTopic, Topic, split_into_deliveries
from cloakroom.streaming.ingest.job import ingest_job
from cloakroom.streaming.runner import StreamJob

_HOURS_PER_BATCH = 6

# A file limit high enough for each batch to read all pending files.
_ALL_FILES = 2**31 - 1


class RecoveryDrillError(RuntimeError):
    """Raised when the ingest does not recover as expected."""


class _FailOnceStore:
    """Store wrapper that fails the first non-empty write."""

    def __init__(self, store: Registry | PublicStore):
        self._store, self.has_struck = store, False

    def __getattr__(self, name: str) -> object:
        return getattr(self._store, name)

    def prepare(self, df: DataFrame) -> UncommittedWrite:
        return self._doomed(self._store.prepare(df))

    def prepare_entries(
        self, entries: DataFrame, number: int | None
    ) -> UncommittedWrite:
        return self._doomed(self._store.prepare_entries(entries, number))

    def stops(self, job: StreamJob) -> bool:
        """Run the job on all available data and return whether the injected failure stopped it."""
        already_failed = self.has_struck
        try:
            job.catch_up()
        except StreamingQueryException:
            if self.has_struck == already_failed:
                raise
            return True
        return False

    def _doomed(self, pending_write: UncommittedWrite) -> UncommittedWrite:
        if not self.has_struck:
            pending_write.commit = self._strike
        return pending_write

    def _strike(self) -> None:
        self.has_struck = True
        raise ConnectionError("drill: the store is out of reach on purpose")


class _InterruptedRegistry(RegistryTable):
    """Registry that runs a callback immediately after the first lookup."""

    def __init__(
        self, spark: SparkSession, path: str, on_first_lookup: Callable[[], object]
    ):
        super().__init__(spark, path)
        self._waiting = [on_first_lookup]

    def entries_for(self, records: DataFrame) -> DataFrame:
        entries = super().entries_for(records)
        if self._waiting:
            entries = materialize(find_registered(records, entries))
            self.interrupt()
        return entries

    def interrupt(self) -> None:
        while self._waiting:
            self._waiting.pop()()


def run_recovery_drill(messages: DataFrame, topic: Topic, stores: Stores) -> None:
    """Ingest the messages in three deliveries, injecting an outage during the second.

    The second batch registers its new identities and then fails. The third delivery arrives while
    the job is down. After recovery, the job is restarted once more with no new input.
    """
    before_outage, during_outage, while_down = split_into_deliveries(messages, 3)
    topic.publish(before_outage)
    ingest_job(topic.stream(), stores).catch_up()

    topic.publish(during_outage)
    failing_store = _FailOnceStore(stores.public)
    was_stopped = failing_store.stops(
        ingest_job(topic.stream(), replace(stores, public=failing_store))
    )
    if not was_stopped and not extract_valid_records(during_outage).isEmpty():
        raise RecoveryDrillError("the outage did not stop the ingest")
    registered_before_stop = stores.registry.entries_for(
        extract_valid_records(messages)
    )

    topic.publish(while_down)
    ingest_job(topic.stream(), stores).catch_up()
    join_keys = [*IDENTITY_COLUMNS, "uuid"]
    if n_changed := registered_before_stop.join(
        stores.registry.read(), join_keys, "left_anti"
    ).count():
        raise RecoveryDrillError(
            f"{n_changed} people have lost their ID in the restart"
        )

    idle_batches: list[BatchReport] = []
    ingest_job(topic.stream(), stores, on_batch=idle_batches.append).catch_up()
    if any(batch.n_messages for batch in idle_batches):
        raise RecoveryDrillError(
            "a restart without new messages has read old ones again"
        )


def trace_messages(stores: Stores) -> DataFrame:
    """Return each stored message's store, copy count and consistency with the other stores."""
    unambiguous_ids = (
        stores.registry.read()
        .groupBy(*IDENTITY_COLUMNS)
        .agg(F.when(F.count("*") == 1, F.min("uuid")).alias("only_uuid"))
    )
    public_records = stores.public.read().withColumnRenamed(
        "favorite_color", "public_color"
    )
    records = stores.master.read().select("msg_id", "uuid", *IDENTITY_COLUMNS)
    id_checks = lookup_join(records, unambiguous_ids, IDENTITY_COLUMNS).select(
        "msg_id",
        "uuid",
        F.col("uuid").eqNullSafe(F.col("only_uuid")).alias("id_agrees"),
    )
    in_master = lookup_join(
        id_checks, public_records, ["uuid"], costly_rows=True
    ).select("msg_id", F.lit("master").alias("store"), "id_agrees", "public_color")
    in_quarantine = stores.quarantine.read().select(
        "msg_id", F.lit("quarantine").alias("store")
    )
    return (
        in_master.unionByName(in_quarantine, allowMissingColumns=True)
        .groupBy("msg_id")
        .agg(
            F.min("store").alias("store"),
            F.count("*").alias("n_copies"),
            F.min("id_agrees").alias("id_agrees"),
            F.min("public_color").alias("public_color"),
        )
    )


def stream_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the recovery drill on the pending messages and return an exactly-once audit.

    After a successful recovery, `n_copies` is 1 for every message and `id_agrees` is true for every
    accepted one.
    """
    stores = open_working_stores(spark, data_dir, "identity_registry")
    topic = TableTopic(spark, create_temp_folder(spark, "topic"))
    run_recovery_drill(read_table(spark, data_dir, "patient_messages"), topic, stores)
    return trace_messages(stores)


def stream_attempt_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest with one injected registry write failure and return the attempt log.

    The messages arrive in four six-hour batches. The first write of new identities fails and stops
    the stream, and its batch is retried after a restart. The failed attempt has no counts or
    previews, and no stage timestamps from that write onward.
    """
    stores = open_working_stores(spark, data_dir, "identity_registry", "public_records")
    topic = TableTopic(
        spark, create_temp_folder(spark, "topic"), files_per_batch=_ALL_FILES
    )
    failing_store = _FailOnceStore(stores.registry)
    job = ingest_job(
        topic.stream(), replace(stores, registry=failing_store), keep_log=True
    )

    def batch_no(ts_col: str) -> Column:
        return (F.hour(ts_col) / _HOURS_PER_BATCH).cast("int").alias("batch_no")

    messages = read_table(spark, data_dir, "patient_messages")
    batches = [
        messages.where(batch_no("ingest_ts") == n)
        for n in range(24 // _HOURS_PER_BATCH)
    ]
    for delivery in topic.prepare_deliveries(batches):
        delivery.commit()
        if failing_store.stops(job):
            job.catch_up()

    attempts = stores.batch_log.read().where(F.col("oldest_ingest_ts").isNotNull())
    return attempts.select(
        batch_no("oldest_ingest_ts"),
        F.row_number()
        .over(Window.partitionBy("batch_id").orderBy("start_ts"))
        .alias("attempt_no"),
        F.get("write_errors.target", 0).alias("failed_target"),
        "n_accepted",
        "n_rejected",
        "n_new",
        F.concat(F.lit("["), F.array_join("previews", ","), F.lit("]")).alias(
            "previews"
        ),
        *[f"{stage}_ts" for stage in ["start", *BATCH_STAGES]],
    )


def preregister_during_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the preregistrations mid-batch and return every identity in the final registry.

    A concurrent writer loads them between the ingest's first lookup and first write. The ingest
    detects the conflict, resolves the batch again and continues. `origin` is the source of each ID:
    `registry`, `preregistered` or `ingest`. Random IDs assigned by the ingest are returned as null.
    """
    stores = open_working_stores(spark, data_dir, "identity_registry")
    entries = read_table(spark, data_dir, "preregistrations")
    load_preregistrations = partial(preregister, stores.registry, entries)
    registry = _InterruptedRegistry(spark, stores.registry.path, load_preregistrations)
    topic = TableTopic(spark, create_temp_folder(spark, "topic"))
    query = ingest_job(topic.stream(), replace(stores, registry=registry)).start(
        "0 seconds"
    )
    try:
        for delivery in split_into_deliveries(
            read_table(spark, data_dir, "patient_messages"), 3
        ):
            topic.publish(delivery)
            query.processAllAvailable()
    finally:
        query.stop()
    # Empty input triggers no lookup, so run the callback if it is still pending.
    registry.interrupt()

    join_keys = [*IDENTITY_COLUMNS, "uuid"]
    existing = read_table(spark, data_dir, "identity_registry").withColumn(
        "old", F.lit("registry")
    )
    proposed = proposed_entries(entries).select(
        *join_keys, F.lit("preregistered").alias("loaded")
    )
    identities = (
        lookup_join(stores.registry.read(), stores.public.read(), ["uuid"])
        .join(existing, join_keys, "left")
        .join(proposed, join_keys, "left")
        .join(stores.master.read().groupBy(*join_keys).count(), join_keys, "left")
        .withColumn("origin", F.coalesce("old", "loaded", F.lit("ingest")))
    )
    return identities.select(
        *IDENTITY_COLUMNS,
        "origin",
        F.when(F.col("origin") != "ingest", F.col("uuid")).alias("known_uuid"),
        F.zeroifnull("count").alias("n_records"),
        "favorite_color",
    )
