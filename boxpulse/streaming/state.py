"""Batch numbers and running totals that survive restarts and replays.

Every checkpoint is a run of its own. What a run's batch writes lies in the
partition (run, batch_id): a replayed batch rewrites only itself, and another
checkpoint writing to the same table never touches it. Counts that add up to
running totals go to a table with versions, which remembers each run's last batch.
"""

from __future__ import annotations

import json
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxpulse.sources.tables import overwrite_partitions, read_if_exists
from boxpulse.sources.versions import FAN_IN, SharedFiles, VersionedTable

RUN = "run"
BATCH = "batch_id"

BATCH_LOG_SCHEMA = T.StructType([T.StructField("epoch", T.LongType()), T.StructField("seq", T.LongType())])


def run_name(checkpoint: str) -> str:
    """A short name for a checkpoint folder, the same after every restart."""
    return "r" + sha256(checkpoint.rstrip("/").encode()).hexdigest()[:12]


def stream_name(spark: SparkSession, checkpoint: str) -> str:
    """The identity that a stream keeps over restarts; a checkpoint made anew in the same place has another."""
    return json.loads(SharedFiles(spark, checkpoint).read("metadata"))["id"]


def write_batch(df: DataFrame, path: str, run: str, number: int) -> None:
    """Write one batch's rows to their own partition, replacing an earlier attempt."""
    overwrite_partitions(df.withColumns({RUN: F.lit(run), BATCH: F.lit(int(number)).cast("long")}), path, (RUN, BATCH))


def add_counts(counts: DataFrame, path: str, run: str, number: int) -> None:
    """Add a batch's counts to a table of totals. A run's numbers rise; a batch that is there already adds nothing."""
    VersionedTable(counts.sparkSession, path, counts.schema).append(counts, run, number)


def _merge(rows: DataFrame, schema: T.StructType, keys: list[str], maxima: tuple[str, ...]) -> DataFrame:
    aggs = [(F.max(c) if c in maxima else F.sum(c).cast("long")).alias(c) for c in schema.fieldNames() if c not in keys]
    return rows.groupBy(*keys).agg(*aggs).select(*schema.fieldNames())


def current(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], maxima: tuple[str, ...] = ()) -> DataFrame:
    """Running totals: per key, the batches' counts added up and `maxima` kept."""
    return _merge(VersionedTable(spark, path, schema).read(), schema, keys, maxima)


def fold(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], maxima: tuple[str, ...] = (),
         fan_in: int = FAN_IN) -> None:
    """Add up the counts of small neighbouring batches, so that reading stays cheap. It may run beside streams."""
    VersionedTable(spark, path, schema).compact(fan_in, merge=lambda rows: _merge(rows, schema, keys, maxima))


class BatchNumbers:
    """Numbers of non-empty micro-batches: 0, 1, 2, ... across restarts of one checkpoint.

    Streaming epoch ids also count batches without data (a run started with
    availableNow ends with one), so they shift across restarts. The log next
    to the checkpoint records epoch -> number; a replayed epoch gets back the
    number it had, so its outputs are rewritten in place. The entry is written
    before any output, so a failure after it cannot renumber the batch. The
    log is read once per start.
    """

    def __init__(self, checkpoint: str):
        self.path = checkpoint.rstrip("/") + ".batches"
        self.known: dict[int, int] | None = None
        self.next = 0

    def of(self, spark: SparkSession, epoch: int) -> int:
        if self.known is None:
            log = read_if_exists(spark, self.path, BATCH_LOG_SCHEMA)
            # only the newest epochs can be replayed
            rows = log.orderBy(F.desc("epoch")).limit(100).collect()
            self.known = {r["epoch"]: r["seq"] for r in rows}
            self.next = max(self.known.values(), default=-1) + 1
        if epoch not in self.known:
            entry = spark.createDataFrame([(int(epoch), self.next)], BATCH_LOG_SCHEMA)
            overwrite_partitions(entry.coalesce(1), self.path, ("epoch",))
            self.known = {epoch: self.next}
            self.next += 1
        return self.known[epoch]
