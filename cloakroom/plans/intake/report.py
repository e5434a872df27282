"""Metrics for a batch ingest attempt. Reports contain no PII, so they are safe to log."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from cloakroom.functions.times import utc_clock
from cloakroom.sources.tables import Table


@dataclass
class BatchReport:
    """Attempt metrics. `n_new` counts newly registered people; the rest count distinct messages."""

    batch_id: int
    start_ts: datetime = field(default_factory=utc_clock)
    stage_ends: dict[str, datetime] = field(default_factory=dict)
    write_errors: list[tuple[str, str]] = field(default_factory=list)
    previews: list[str] = field(default_factory=list)
    oldest_ingest_ts: datetime | None = None
    n_messages: int = 0
    n_rejected: int = 0
    n_accepted: int = 0
    n_new: int = 0

    @property
    def n_stored_before(self) -> int:
        return self.n_messages - self.n_rejected - self.n_accepted

    @property
    def seconds(self) -> float:
        return (self.stage_ends["finish"] - self.start_ts).total_seconds()

    def end(self, stage: str) -> None:
        """Record when a `schemas.BATCH_STAGES` stage ends. Monotonic even if the clock goes back."""
        self.stage_ends[stage] = max(
            utc_clock(), self.start_ts, *self.stage_ends.values()
        )

    @contextmanager
    def writing(self, target: str) -> Iterator[None]:
        """Record write errors by exception type only, since the message may contain record data."""
        try:
            yield
        except Exception as exc:
            self.write_errors.append((target, type(exc).__name__))
            raise

    def append_to(self, batch_log: Table) -> None:
        """Append this report to the batch log. Outcome columns are null for unfinished attempts."""
        row = vars(self) | {
            f"{stage}_ts": end_ts for stage, end_ts in self.stage_ends.items()
        }
        if "finish" not in self.stage_ends:
            row |= dict.fromkeys(["n_accepted", "n_rejected", "n_new", "previews"])
        arrow_table = pa.Table.from_pylist([row], to_arrow_schema(batch_log.schema))
        batch_log.append(batch_log.spark.createDataFrame(arrow_table, batch_log.schema))
