"""Ingest a batch of messages into the stores. Shared by streaming and batch jobs.

There is no transaction across stores, so consistency depends on the commit order:

1. New identities are added to the registry before their IDs appear in any other store.
2. Each patient's latest colour is upserted into the public store.
3. The master store commits last. A master or quarantine row marks a message as processed.

Processed messages are skipped, and the first two steps are idempotent for unprocessed ones. A batch
can therefore be retried after a failure at any step, and redelivery is a no-op, even with a new
checkpoint. On a concurrent write conflict, the batch is immediately resolved again.
"""

import logging
import math
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass, field
from datetime import datetime
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloakroom.functions.ids import new_uuid
from cloakroom.functions.times import instant, timestamp_to_seconds
from cloakroom.operators.identity import anonymize, attach_ids, identity_links, preview
from cloakroom.operators.latest import latest_per_key
from cloakroom.operators.records import accepted, rejected, triage
from cloakroom.plans.intake.report import BatchReport
from cloakroom.runtime.sizes import broadcast_limit, fits_broadcast
from cloakroom.runtime.workspace import cached, short_lived_folders, side_by_side
from cloakroom.schemas import IDENTITY_COLUMNS, RECORD_ORDER
from cloakroom.sources.receipts import (
    Marks,
    PartitionRanges,
    find_processed_messages,
    exclude_processed_messages,
)
from cloakroom.sources.stores import (
    UncommittedWrite,
    Stores,
    as_master_rows,
    with_ingest_second,
)
from cloakroom.sources.tables import WriteConflictError

log = logging.getLogger(__name__)

# Upper bound on the size of a broadcast row's message ID, birth date and UUID, excluding the name.
_KEY_BYTES = 80

_MIN_ROWS_PER_FILE = 20_000
_MAX_CONFLICTS = 10


def ingest_batch(
    messages: DataFrame,
    stores: Stores,
    batch_id: int = 0,
    secret_key: bytes | None = None,
) -> BatchReport:
    """Write all unprocessed messages to the stores, raising if a write fails.

    New identities get random IDs, or deterministic IDs if `secret_key` is given. Nothing is written
    if the batch has no new messages.
    """
    return ingest_triaged(triage(messages, stores.rules), stores, batch_id, secret_key)


def ingest_triaged(
    triaged: DataFrame,
    stores: Stores,
    batch_id: int,
    secret_key: bytes | None = None,
    keep_log: bool = False,
) -> BatchReport:
    """Like `ingest_batch`, but for messages already validated by `triage`, such as streaming input.

    With `keep_log`, every attempt is appended to `stores.batch_log`, including failed ones. Stages
    then run sequentially so that each can be timed, which slows down the batch.
    """
    with cached(triaged.distinct()) as batch:
        for n_conflicts in range(_MAX_CONFLICTS + 1):
            report = BatchReport(batch_id)
            try:
                with short_lived_folders(), ExitStack() as exit_stack:
                    _BatchAttempt(batch, stores, report, exit_stack, keep_log).run(
                        secret_key
                    )
                break
            except WriteConflictError:
                if n_conflicts == _MAX_CONFLICTS:
                    raise
            finally:
                if keep_log:
                    report.append_to(stores.batch_log)
    log.info(
        "batch %d took %.3f s: %d accepted, %d rejected, %d stored before %s",
        report.batch_id,
        report.seconds,
        report.n_accepted,
        report.n_rejected,
        report.n_stored_before,
        " ".join(report.previews),
    )
    return report


@dataclass(frozen=True)
class _Extent:
    """Batch statistics: size for choosing the join strategy, and ranges for pruning store scans."""

    n_messages: int
    spans: PartitionRanges
    oldest: datetime | None
    fits_broadcast: bool

    @classmethod
    def of(cls, batch: DataFrame) -> "_Extent":
        agg_exprs = [
            "count(*) AS n_messages",
            "min(msg_id) AS first_id",
            "max(msg_id) AS last_id",
            "min(ingest_ts) AS oldest",
            f"sum({_KEY_BYTES} + zeroifnull(octet_length(name))) AS key_bytes",
        ]
        partition_stats = (
            batch.groupBy("topic_partition").agg(*map(F.expr, agg_exprs)).collect()
        )
        key_bytes = sum(row.key_bytes for row in partition_stats)
        return cls(
            n_messages=sum(row.n_messages for row in partition_stats),
            spans={
                row.topic_partition: (row.first_id, row.last_id)
                for row in partition_stats
            },
            oldest=min((row.oldest for row in partition_stats), default=None),
            fits_broadcast=key_bytes <= broadcast_limit(batch.sparkSession),
        )

    def in_few_files(self, df: DataFrame) -> DataFrame:
        """Coalesce based on the full batch size, since the write tasks scan the whole batch."""
        return df.coalesce(math.ceil(self.n_messages / _MIN_ROWS_PER_FILE))


class _StartVersions:
    """Each store's next write version, captured before an attempt reads the stores."""

    def __init__(self, stores: Stores):
        self.registry = stores.registry.next_number()
        self.latest = stores.latest.next_number()
        self.quarantine = stores.quarantine.next_number()
        self.master = stores.master.next_number()
        self.quarantine_marks = Marks.of(stores.quarantine, stores.erased_messages)
        self.master_marks = Marks.of(stores.master, stores.erased_messages)
        self.latest_records = stores.latest.versions()


class _StoreWrite(NamedTuple):
    """A store write, with the report counter that shows if it has rows and the stage it ends."""

    target: str
    prepare: Callable[[], UncommittedWrite]
    count: str
    stage: str | None = None


@dataclass
class _BatchAttempt:
    """A single ingest attempt. `held` owns its cached data and uncommitted writes until it ends."""

    batch: DataFrame
    stores: Stores
    report: BatchReport
    held: ExitStack
    is_timed: bool
    _extent: _Extent = field(init=False)
    _start: _StartVersions = field(init=False)

    def run(self, secret_key: bytes | None) -> None:
        stores, report = self.stores, self.report
        get_registry_entries = cache(
            lambda: stores.registry.entries_for(accepted(self.batch))
        )

        def snapshot_stores() -> _StartVersions:
            snapshot = _StartVersions(stores)
            if not self.is_timed:
                get_registry_entries()
            return snapshot

        if not self.is_timed:
            # Populate the cache before the lookup and statistics jobs read it concurrently.
            self.batch.count()
        self._extent, self._start, new_id = side_by_side(
            self.batch.sparkSession,
            partial(_Extent.of, self.batch),
            snapshot_stores,
            partial(new_uuid, secret_key),
        )
        report.n_messages, report.oldest_ingest_ts = (
            self._extent.n_messages,
            self._extent.oldest,
        )
        report.end("keys")
        if report.n_messages:
            self._store(self._identify(get_registry_entries(), new_id))
        report.end("finish")

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize a stage when timing, since Spark otherwise fuses lookup through assignment."""
        if self.is_timed:
            self.held.enter_context(cached(df)).count()
            self.report.end(name)
        return df

    def _share(self, df: DataFrame) -> DataFrame:
        """Eagerly cache a DataFrame for concurrent readers.

        With a lazy cache, each reader would compute the missing partitions itself, and could plan
        its query using row counts that another reader has not finished reporting.
        """
        self.held.enter_context(cached(df)).count()
        return df

    def _identify(self, entries: DataFrame, new_id: Column) -> DataFrame:
        """Return the unprocessed messages with `uuid` and `is_new` columns added.

        For a small batch the registry is scanned but never shuffled.
        """
        batch = self.batch
        ranges = self._extent.spans
        can_broadcast = self._extent.fits_broadcast
        if self.is_timed or (can_broadcast and not fits_broadcast(entries)):
            identities = batch.select(*IDENTITY_COLUMNS)
            identities = (
                F.broadcast(identities) if can_broadcast else identities.distinct()
            )
            # Without a broadcast, a semi join would shuffle the identities once per registry part.
            join_type = "left_semi" if can_broadcast else "inner"
            entries = self._stage(
                "lookup", entries.join(identities, IDENTITY_COLUMNS, join_type)
            )

        snapshot = self._start
        if overlaps := snapshot.master_marks.overlaps(
            ranges
        ) + snapshot.quarantine_marks.overlaps(ranges):
            batch = exclude_processed_messages(
                batch,
                find_processed_messages(batch, self.stores, overlaps, can_broadcast),
            )
        if can_broadcast:
            joined = self._stage(
                "join", batch.join(F.broadcast(entries), IDENTITY_COLUMNS, "left")
            )
        else:
            joined = self._stage("join", attach_ids(batch, entries))

        unprocessed = joined.withColumn(
            "is_new", F.expr("reason IS NULL AND uuid IS NULL")
        )
        if self.is_timed:
            return self._assign_in_stages(unprocessed, new_id)
        return self._share(unprocessed.withColumn("uuid", F.coalesce("uuid", new_id)))

    def _assign_in_stages(self, unprocessed: DataFrame, new_id: Column) -> DataFrame:
        """Assign IDs to new identities. Only their rows change after the join and are re-cached."""
        unregistered = unprocessed.where("is_new")
        n_unregistered = unregistered.count()
        self.report.end("filter")
        if not n_unregistered:
            self.report.end("assign")
            return unprocessed
        assigned = self._stage("assign", unregistered.withColumn("uuid", new_id))
        return unprocessed.where("NOT is_new").unionByName(assigned)

    def _store(self, resolved: DataFrame) -> None:
        stores = self.stores
        report = self.report
        stats = self._extent
        snapshot = self._start
        records = resolved.where("reason IS NULL")
        latest = self._share(self._latest_records(records))
        changes = stats.in_few_files(latest)

        def collect_counts() -> None:
            flags = resolved.selectExpr(
                "int(reason IS NOT NULL) AS rejected",
                "int(reason IS NULL) AS accepted",
                "0 AS new",
            )
            sums = (
                flags.union(latest.selectExpr("0", "0", "int(is_new)")).groupBy().sum()
            )
            [totals] = sums.collect()
            report.n_rejected, report.n_accepted, report.n_new = (
                total or 0 for total in totals
            )

        def prepare_registry() -> UncommittedWrite:
            entries = stats.in_few_files(identity_links(records.where("is_new")))
            return stores.registry.prepare_entries(entries, snapshot.registry)

        def prepare_public(condition: str) -> UncommittedWrite:
            return stores.public.prepare(anonymize(changes.where(condition)))

        def prepare_latest() -> UncommittedWrite:
            return stores.latest.prepare(with_ingest_second(changes), snapshot.latest)

        def prepare_quarantine() -> UncommittedWrite:
            df = stats.in_few_files(rejected(resolved))
            commit_metadata = snapshot.quarantine_marks.note_after(stats.spans)
            return stores.quarantine.prepare(df, snapshot.quarantine, commit_metadata)

        def prepare_master() -> UncommittedWrite:
            audit_columns = {
                "stored_ts": instant(report.stage_ends["known_write"]),
                "batch_id": F.lit(report.batch_id).cast("bigint"),
            }
            df = stats.in_few_files(
                as_master_rows(records.withColumns(audit_columns), imported=False)
            )
            commit_metadata = snapshot.master_marks.note_after(stats.spans)
            return stores.master.prepare(df, snapshot.master, commit_metadata)

        registry_write = _StoreWrite(
            "registry", prepare_registry, "n_new", "registry_write"
        )
        if self.is_timed:
            collect_counts()
            self._write(registry_write)
            self._write(
                _StoreWrite(
                    "public_new",
                    partial(prepare_public, "is_new"),
                    "n_new",
                    "new_write",
                )
            )
            prepare_known = partial(prepare_public, "is_new IS NOT TRUE")
            self._write(
                _StoreWrite("public_known", prepare_known, "n_accepted", "known_write")
            )
            report.previews = [
                row.json_text for row in preview(latest, keeps_nulls=True).collect()
            ]
        else:
            public_write = _StoreWrite(
                "public", partial(prepare_public, "true"), "n_accepted", "known_write"
            )
            self._write(registry_write, public_write, meanwhile=collect_counts)
        final_writes = [
            _StoreWrite("latest", prepare_latest, "n_accepted"),
            _StoreWrite("quarantine", prepare_quarantine, "n_rejected"),
            _StoreWrite("master", prepare_master, "n_accepted"),
        ]
        self._write(*[write for write in final_writes if getattr(report, write.count)])

    def _latest_records(self, records: DataFrame) -> DataFrame:
        """Return each patient's latest record. `is_new` is null if an earlier batch stored it."""
        min_ingest_second = timestamp_to_seconds(instant(self._extent.oldest))
        existing = self._start.latest_records.where(
            F.col("ingest_second") >= min_ingest_second
        )
        if self._extent.fits_broadcast:
            known_ids = records.where("NOT is_new").select("uuid")
            existing = existing.join(F.broadcast(known_ids), "uuid", "left_semi")
        incoming = records.select("uuid", *RECORD_ORDER, "favorite_color", "is_new")
        combined = incoming.unionByName(
            existing.drop("ingest_second"), allowMissingColumns=True
        )
        return latest_per_key(combined, ["uuid"], if_any=F.col("is_new").isNotNull())

    def _write(
        self, *writes: _StoreWrite, meanwhile: Callable[[], None] = lambda: None
    ) -> None:
        """Prepare the writes concurrently, then commit the non-empty ones in order."""

        def prepare(write: _StoreWrite) -> UncommittedWrite:
            with self.report.writing(write.target):
                return self.held.enter_context(write.prepare())

        actions = [*[partial(prepare, write) for write in writes], meanwhile]
        for write, pending in zip(
            writes, side_by_side(self.batch.sparkSession, *actions)
        ):
            if getattr(self.report, write.count):
                with self.report.writing(write.target):
                    pending.commit()
            if write.stage:
                self.report.end(write.stage)
