"""Throughput and latency benchmarks for the real ingest stream."""

import math
import time
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cloakroom.functions.draws import hash_randint
from cloakroom.functions.payloads import pad_payload
from cloakroom.functions.times import instant, seconds, seconds_between, utc_clock
from cloakroom.loadtest.loads import generate_synthetic_records, preregister_half
from cloakroom.operators.skew import lookup_join
from cloakroom.plans.intake.report import BatchReport
from cloakroom.runtime.sizes import core_count
from cloakroom.runtime.workspace import materialize, create_temp_folder
from cloakroom.schemas import CONTENT_COLUMNS
from cloakroom.sources.inputs import read_table
from cloakroom.sources.stores import Stores, open_working_stores
from cloakroom.sources.topics import FolderTopic, as_messages
from cloakroom.streaming.ingest.job import ingest_job
from cloakroom.streaming.runner import DEFAULT_INTERVAL
from cloakroom.targets import (
    ACCEPTANCE_SECONDS,
    LATENCY_SECONDS,
    LOAD_SECONDS,
    RECORD_BYTES,
    RECORDS_PER_MINUTE,
)

# A full load is published in batches ("waves") of two seconds of traffic each.
_MAX_BATCHES = LOAD_SECONDS // LATENCY_SECONDS
_RECORDS_PER_BATCH = RECORDS_PER_MINUTE / _MAX_BATCHES

# The producer batch index is stored in the high bits of `msg_id`, so IDs increase like offsets.
_BATCH_ID_SHIFT = 56

_MAX_LATENESS_SECONDS = 6 * 24 * 3600


@dataclass(frozen=True)
class LoadProfile:
    """Producer settings. Records are sent unthrottled, or at the target rate if `paced`.

    Each message includes `padding_bytes` of padding that the ingest job has to read. Unless the
    padding is `compressible`, a million messages take 20 GB of disk. One message in `late_every`
    is backdated by up to six days.
    """

    padding_bytes: int = RECORD_BYTES
    paced: bool = False
    compressible: bool = True
    late_every: int = 200
    interval: str = DEFAULT_INTERVAL


def benchmark_load(
    records: DataFrame, stores: Stores, shape: LoadProfile = LoadProfile()
) -> DataFrame:
    """Publish records to a running ingest job and return throughput and latency metrics.

    `stores` must contain no audit records. End-to-end latency runs from when a record's producer
    batch starts sending until the micro-batch that stored it finishes and it is visible in every
    store. Ingest latency starts once the producer batch is in the topic. A target is met only if
    at least a million full-size records were sent and none was lost.
    """
    spark = records.sparkSession
    n_sent, n_valid = records.agg(
        F.count("*"), F.count_if(stores.rules.record_fits())
    ).first()
    batches = _prepare_batches(records, n_sent)
    topic = FolderTopic(spark, create_temp_folder(spark, "topic"))
    reports: list[BatchReport] = []
    query = ingest_job(topic.stream(), stores, on_batch=reports.append).start(
        shape.interval
    )
    try:
        start_times, end_times = _send_batches(batches, n_sent, topic, shape)
        query.processAllAvailable()
    finally:
        query.stop()

    send_times = pa.table(
        {"wave": range(len(batches)), "sent_ts": start_times, "arrived_ts": end_times}
    )
    finish_times = pa.array(
        [report.stage_ends["finish"] for report in reports], pa.timestamp("us")
    )
    batch_ids = pa.array([report.batch_id for report in reports], pa.int64())
    visible_times = pa.table({"batch_id": batch_ids, "visible_ts": finish_times})
    stored = stores.master.read().withColumn(
        "wave", F.shiftright("msg_id", _BATCH_ID_SHIFT)
    )
    for times, key, columns in (
        (send_times, "wave", "sent_ts timestamp_ntz, arrived_ts timestamp_ntz"),
        (visible_times, "batch_id", "visible_ts timestamp_ntz"),
    ):
        stored = lookup_join(
            stored, spark.createDataFrame(times, f"{key} long, {columns}"), [key]
        )
    is_full_load = n_sent >= RECORDS_PER_MINUTE and shape.padding_bytes >= RECORD_BYTES
    return stored.agg(
        F.lit(n_sent).cast("bigint").alias("n_sent"),
        F.count("*").alias("n_stored"),
        F.lit(sum(report.n_new for report in reports))
        .cast("bigint")
        .alias("n_new_people"),
        F.lit(shape.padding_bytes).alias("padding_bytes"),
        F.lit(len(reports)).alias("n_batches"),
        F.lit(is_full_load).alias("is_full_volume"),
        *_performance_metrics(
            n_sent,
            start_times[0],
            end_times[-1],
            F.lit(is_full_load) & (F.count("*") == n_valid),
        ),
    )


def _performance_metrics(
    n_sent: int, send_start: datetime, send_end: datetime, counts: Column
) -> list[Column]:
    latency = seconds_between(F.col("sent_ts"), F.col("visible_ts"))
    ingest_latency = seconds_between(F.col("arrived_ts"), F.col("visible_ts"))
    total_seconds = seconds_between(instant(send_start), F.max("visible_ts"))
    drain_seconds = seconds_between(instant(send_end), F.max("visible_ts"))
    throughput = F.try_divide(F.lit(60.0 * n_sent), total_seconds)
    send_seconds = (send_end - send_start).total_seconds()
    meets_deadline = F.lit(send_seconds <= LOAD_SECONDS) & (
        drain_seconds <= ACCEPTANCE_SECONDS
    )
    return [
        F.lit(send_seconds).alias("send_seconds"),
        drain_seconds.alias("settle_seconds"),
        throughput.alias("records_per_minute"),
        F.percentile_approx(latency, 0.5).alias("p50_delay_seconds"),
        F.max(latency).alias("max_delay_seconds"),
        F.max(ingest_latency).alias("max_ingest_delay_seconds"),
        (counts & (throughput >= RECORDS_PER_MINUTE)).alias("throughput_met"),
        (counts & (F.max(latency) <= LATENCY_SECONDS)).alias("latency_met"),
        (counts & meets_deadline).alias("sent_and_settled_in_time"),
    ]


def _prepare_batches(records: DataFrame, n_sent: int) -> list[DataFrame]:
    """Stage the batches on disk up front, so publishing takes little CPU from the ingest job."""
    spark = records.sparkSession
    n_batches = min(max(math.ceil(n_sent / _RECORDS_PER_BATCH), 1), _MAX_BATCHES)
    batch_index = hash_randint(n_batches, F.col("sent_id"), seed=0, purpose="wave")
    msg_id = F.shiftleft(batch_index, _BATCH_ID_SHIFT) + F.monotonically_increasing_id()
    with_ids = records.repartition(core_count(spark), "sent_id").select(
        msg_id.alias("msg_id"), *CONTENT_COLUMNS, batch_index.alias("wave")
    )
    staging_dir = create_temp_folder(spark, "waves")
    with_ids.write.mode("append").partitionBy("wave").parquet(staging_dir)
    staged = spark.read.schema(with_ids.schema).parquet(staging_dir)
    return [staged.where(F.col("wave") == i) for i in range(n_batches)]


def _send_batches(
    batches: list[DataFrame], n_sent: int, topic: FolderTopic, shape: LoadProfile
) -> tuple[list[datetime], list[datetime]]:
    """Publish each batch and return the send start and end times."""
    batch_seconds = (
        60 * n_sent / len(batches) / RECORDS_PER_MINUTE if shape.paced else 0
    )
    msg_id = F.col("msg_id")
    is_late = hash_randint(shape.late_every, msg_id, seed=0, purpose="late") == 0
    lateness = is_late.cast("int") * hash_randint(
        _MAX_LATENESS_SECONDS, msg_id, 0, "lateness"
    )
    padded_payload = pad_payload(
        F.col("payload"), shape.padding_bytes, shape.compressible
    )
    start_times = []
    end_times = []
    run_start = time.monotonic()
    for i, batch in enumerate(batches):
        time.sleep(max(run_start + i * batch_seconds - time.monotonic(), 0))
        start_times.append(utc_clock())
        messages = as_messages(
            batch, msg_id, instant(start_times[-1]) - seconds(1) * lateness
        )
        topic.publish(messages.withColumn("payload", padded_payload))
        end_times.append(utc_clock())
    return start_times, end_times


def benchmark_synthetic_load(
    spark: SparkSession,
    n_records: int = RECORDS_PER_MINUTE,
    shape: LoadProfile = LoadProfile(),
) -> DataFrame:
    """Run the full acceptance benchmark on synthetic records, half of them preregistered."""
    stores = Stores.under(spark, create_temp_folder(spark, "stores"))
    records = materialize(generate_synthetic_records(spark, n_records))
    preregister_half(records, stores)
    return benchmark_load(records, stores, shape)


def load_test_timed(
    spark: SparkSession,
    data_dir: str,
    padding_bytes: int = RECORD_BYTES,
    min_records: int = RECORDS_PER_MINUTE,
) -> DataFrame:
    """Replay at least a million logged records at 20 KB each and measure throughput and latency.

    A shorter log is replayed several times. After the first pass, half of the names are suffixed
    with the pass number so that new identities keep arriving. A load of fewer than a million
    records never meets the targets.
    """
    send_log = read_table(spark, data_dir, "sent_records")
    n_passes = max(math.ceil(min_records / (send_log.count() or math.inf)), 1)
    pass_num = F.col("pass")
    sent_id = F.xxhash64("sent_id", "pass")
    is_renamed = (pass_num > 1) & (
        hash_randint(2, sent_id, seed=0, purpose="new person") == 0
    )
    name = F.when(is_renamed, F.concat("name", F.lit(" #"), pass_num)).otherwise(
        F.col("name")
    )
    replicated = send_log.withColumn(
        "pass", F.explode(F.sequence(F.lit(1), F.lit(n_passes)))
    )
    stores = open_working_stores(spark, data_dir, "identity_registry")
    records = replicated.withColumns({"sent_id": sent_id, "name": name})
    return benchmark_load(records, stores, LoadProfile(padding_bytes))
