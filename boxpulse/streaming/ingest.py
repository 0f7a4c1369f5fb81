"""Ingest job: raw records to the stored message table, rejects and the failure feed.

Per micro-batch: records that were stored before are left out, whenever and by
whichever checkpoint they were read; failure lines go unchanged and without key
to the failure feed, well-formed lines are parsed and appended to the nested
message table, malformed lines go to the rejects table with the reason, and the
batch's counts go to the monitoring table. Non-empty batches are numbered 0, 1,
2, ...

The message table has versions (see `boxpulse.sources.versions`): each batch adds
one, and `compact_ingest_table` merges what they leave while the stream runs. The other
outputs are partitioned by the stream's name and the batch number and overwritten
per batch. A batch is done once its record ids are in the index; until then a
replay after a restart writes the same again. Empty batches write nothing.

The same job loads a folder once as a batch: the file source remembers the
files it has read, so running the load again appends nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from boxpulse import schema as S
from boxpulse.functions.tokens import is_failure_line
from boxpulse.operators.parse import REASON, parse_lines, records
from boxpulse.sources.tables import flat_messages, nest_messages
from boxpulse.sources.versions import Version, VersionedTable
from boxpulse.streaming import state
from boxpulse.streaming.failures import to_kafka
from boxpulse.streaming.record_index import Ranges, RecordIndex, stream_partition
from boxpulse.streaming.sources import record_stream

STORED_SCHEMA = T.StructType([T.StructField("record_id", T.LongType()), *S.MESSAGE_SCHEMA.fields])

# Numbers a non-empty batch, given its records.
Numbering = Callable[[DataFrame], int]
# The time from which on a table with a batch counts as complete, given its records.
Dating = Callable[[DataFrame], dt.datetime]


@dataclass(frozen=True)
class IngestTargets:
    """Where the ingest job writes. Rejects, failures and metrics are partitioned by run and batch_id."""

    messages: str          # record_id + the three message structs, with versions
    rejects: str           # record_id, value, reason
    failures: str          # record_id, value: the failure feed as a table
    metrics: str           # batch_id, received, failures, stored, rejected
    kafka_servers: str | None = None   # also publish failure lines to Kafka when set
    failure_topic: str = "StbFailure"

    def message_table(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(spark, self.messages, STORED_SCHEMA)

    def record_index(self, spark: SparkSession) -> RecordIndex:
        return RecordIndex(spark, f"{self.messages.rstrip('/')}/_records")


def _at_once(spark: SparkSession, writes: list[Callable[[], object]]) -> list:
    """Run independent writes side by side; the first error is raised once all have ended."""
    with ThreadPoolExecutor(len(writes)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(write)) for write in writes]
    return [write.result() for write in started]


def _ranges(records: DataFrame, *counts: Column) -> tuple[Ranges, list[Row]]:
    """The range of record ids per stream partition, and the rows that it and `counts` come from."""
    rows = records.groupBy(stream_partition().alias("partition")).agg(
        F.min("record_id").alias("low"), F.max("record_id").alias("high"), *counts).collect()
    return {r["partition"]: [r["low"], r["high"]] for r in rows}, rows


def _counted(parsed: DataFrame) -> tuple[Ranges, dict[str, int]]:
    """The range of record ids per stream partition, and the batch's counts."""
    ranges, rows = _ranges(parsed, F.count(F.lit(1)).alias("received"), F.count_if("failure").alias("failures"),
                           F.count_if(F.col(REASON).isNull()).alias("stored"))
    return ranges, {name: sum(r[name] for r in rows) for name in ("received", "failures", "stored")}


def _unstored(batch: DataFrame, index: RecordIndex, known: Version) -> DataFrame:
    """The records of a batch that the index does not hold. Only their ids are read to tell."""
    stored = index.stored_among(batch, _ranges(batch)[0], known) if known.parts else None
    return batch if stored is None else batch.join(stored, "record_id", "left_anti")


def ingest_batch(batch: DataFrame, batch_id: int | Callable[[], int] | None, targets: IngestTargets, run: str = "load",
                 epoch: int | None = None, complete_at: Dating | None = None) -> int | None:
    """Process one micro-batch of raw records; returns its number, or None when there is nothing new in it.

    `epoch` counts the batches of `run` upwards (default: `batch_id`, if that is a number); one that was
    finished before is not processed again. `batch_id` may be a callable that is
    asked for the number only once the batch is known to hold new records, or
    None for the next number of the run. `complete_at` gives the time from which on
    the message table with this batch counts (default: now).
    """
    spark = batch.sparkSession
    messages, index = targets.message_table(spark), targets.record_index(spark)
    known = index.table.current()
    epoch = batch_id if epoch is None else epoch
    if known.has(run, epoch):
        return None
    # stored records go first: they are neither parsed nor kept
    new = records(_unstored(batch, index, known))
    parsed = parse_lines(new, keep=("record_id", "value")).withColumn("failure", is_failure_line("value")).persist()
    try:
        ranges, counts = _counted(parsed)
        if counts["received"] == 0:
            return None
        numbers = f"{run} batches"
        number = known.done.get(numbers, -1) + 1 if batch_id is None else batch_id() if callable(batch_id) else int(batch_id)
        failures = parsed.where("failure").select("record_id", "value")
        bad = parsed.where(F.col(REASON).isNotNull()).select("record_id", "value", REASON)
        good = nest_messages(parsed.where(F.col(REASON).isNull()), keep=("record_id",))
        metrics = spark.createDataFrame(
            [(counts["received"], counts["failures"], counts["stored"], counts["received"] - counts["stored"])],
            "received bigint, failures bigint, stored bigint, rejected bigint").coalesce(1)
        moment = complete_at(batch) if complete_at else None
        writes = [lambda: index.write(parsed, ranges),
                  lambda: messages.append(good, run, epoch, moment),
                  lambda: state.write_batch(failures, targets.failures, run, number),
                  lambda: state.write_batch(bad, targets.rejects, run, number),
                  lambda: state.write_batch(metrics, targets.metrics, run, number)]
        if targets.kafka_servers:
            writes.append(lambda: to_kafka(failures, targets.kafka_servers, targets.failure_topic))
        ids, *_ = _at_once(spark, writes)
        index.table.add(ids, run, epoch, counters={numbers: number})
        return number
    finally:
        parsed.unpersist()


def start_ingest(records: DataFrame, targets: IngestTargets, checkpoint: str, trigger: dict | None = None,
                 query_name: str | None = None, numbering: Numbering | None = None,
                 complete_at: Dating | None = None) -> StreamingQuery:
    """Start the ingest job on a stream of raw records.

    `trigger` is passed to `DataStreamWriter.trigger`, e.g. {"processingTime": "2 seconds"}
    for a live feed or {"availableNow": True} to drain what is there and stop.
    `numbering` replaces the running batch numbers, e.g. by the day that a batch holds.
    `complete_at` dates the versions of the message table (default: when a batch is stored).
    Jobs that run at the same time into the same tables must read different records.
    """
    def run(batch: DataFrame, epoch: int) -> None:
        number = (lambda: numbering(batch)) if numbering else None
        ingest_batch(batch, number, targets, state.stream_name(batch.sparkSession, checkpoint), epoch, complete_at)

    writer = (records.writeStream
              .foreachBatch(run)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "2 seconds"})))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def load_folder(spark: SparkSession, folder: str, targets: IngestTargets, checkpoint: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> None:
    """Load every record file in `folder` not loaded before under this checkpoint, then stop."""
    query = start_ingest(record_stream(spark, folder, fmt, max_files_per_trigger), targets, checkpoint,
                         trigger={"availableNow": True})
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def read_messages(spark: SparkSession, targets: IngestTargets, version: Version | None = None) -> DataFrame:
    """The stored messages, now or in an earlier version, as record_id plus the 47 flat fields."""
    return flat_messages(targets.message_table(spark).read(version), keep=("record_id",))


def compact_ingest_table(spark: SparkSession, targets: IngestTargets) -> Version:
    """Merge the small parts that batches leave in the message table and the record index.

    No row is added, dropped or changed. It may run while streams write.
    """
    targets.record_index(spark).compact()
    return targets.message_table(spark).compact()


def read_metrics(spark: SparkSession, targets: IngestTargets) -> DataFrame:
    return spark.read.parquet(targets.metrics).select(
        F.col(state.BATCH).cast("long"), "received", "failures", "stored", "rejected")


MESSAGE_COLUMNS = ("record_id",) + S.FIELD_NAMES
