"""Streaming k-means job: resume the stored model, update it per batch, publish counts and centres.

The model table holds one version per batch (k rows: batch_id, cluster,
center, weight). A run remembers the version it started from; its non-empty
batch number n (see `state.BatchNumbers`) reads the newest complete version
up to start + n and writes version start + 1 + n. Per batch, in order: the batch's vectors update the model
(executors reduce the batch to k sums, the driver applies the rule), the
batch is assigned to the updated centres and its (mac, cluster) counts are
written under the new batch id, the same counts go to optional running totals, the
centres table is replaced, and the new model version is written last. A
replayed batch therefore starts from the same model and rewrites the same
partitions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxpulse import schema as S
from boxpulse.operators import kmeans as K
from boxpulse.operators import stream_update as U
from boxpulse.operators.parse import well_formed
from boxpulse.sources.tables import overwrite_partitions, read_if_exists
from boxpulse.streaming import state
from boxpulse.streaming.sources import unique_records


@dataclass(frozen=True)
class StreamKMeansTargets:
    model: str                 # versioned model table, partitioned by batch_id
    counts: str                # per-batch (batch_id, mac, cluster, count)
    centers: str               # latest centres in long form, replaced per batch
    totals: str | None = None  # running (mac, cluster, count), see `cluster_totals`


def newest_model(spark: SparkSession, model_table: str, k: int, up_to: int | None = None) -> DataFrame:
    table = read_if_exists(spark, model_table, S.MODEL_SCHEMA)
    if up_to is not None:
        table = table.where(F.col("batch_id") <= up_to)
    return K.newest_complete_model(table, k)


def start_version(spark: SparkSession, model_table: str, checkpoint: str, k: int, seed: int = 42) -> int:
    """The model version this checkpoint started from, fixed at the first start.

    Without a complete stored model the job starts cold: k random centres
    (`K.random_centers`) of weight 0 are written as the version above every
    stored one (0 for an empty table), so a version cut short is never read.
    """
    marker = checkpoint.rstrip("/") + ".start"
    found = read_if_exists(spark, marker, "start bigint").first()
    if found is not None:
        return int(found["start"])
    _, _, version = K.collect_model(newest_model(spark, model_table, k))
    if version is None:
        stored = read_if_exists(spark, model_table, S.MODEL_SCHEMA).agg(F.max("batch_id")).first()[0]
        version = 0 if stored is None else int(stored) + 1
        seed_model = K.model_frame(spark, K.random_centers(k, seed), [0.0] * k, version)
        overwrite_partitions(seed_model.coalesce(1), model_table, ("batch_id",))
    spark.createDataFrame([(int(version),)], "start bigint").coalesce(1).write.mode("overwrite").parquet(marker)
    return int(version)


def batch_vectors(batch: DataFrame) -> DataFrame:
    """Feature vectors of the well-formed records of a batch."""
    return K.feature_vectors(well_formed(batch))


class ModelUpdater:
    """Updates the model batch by batch; it is read from storage only after a start and for a replay."""

    def __init__(self, checkpoint: str, targets: StreamKMeansTargets, start: int, k: int, decay: float,
                 numbering: Callable[[DataFrame], int] | None = None):
        self.targets, self.start, self.k, self.decay, self.numbering = targets, start, k, decay, numbering
        self.numbers, self.run = state.BatchNumbers(checkpoint), state.run_name(checkpoint)
        self.held: tuple[int, K.Centers, list[float]] | None = None

    def model_before(self, spark: SparkSession, version: int) -> tuple[K.Centers, list[float]]:
        if self.held is None or self.held[0] >= version:
            centers, weights, found = K.collect_model(newest_model(spark, self.targets.model, self.k, up_to=version - 1))
            self.held = (found, centers, weights)
        return self.held[1], self.held[2]

    def update(self, batch: DataFrame, epoch: int) -> None:
        """One micro-batch: update the model, then write counts, totals, centres and the new version last.

        A batch without a well-formed record changes nothing, but for its number.
        """
        spark = batch.sparkSession
        kept = batch.select("record_id", "value", "received_at").persist()
        vectors = batch_vectors(kept).persist()
        try:
            if kept.isEmpty():
                return
            number = self.numbering(kept) if self.numbering else self.numbers.of(spark, epoch)
            target = self.start + 1 + number
            centers, weights, n = U.update(vectors, *self.model_before(spark, target), self.decay)
            if n == 0:
                return
            counts = K.device_cluster_counts(K.assign(vectors, centers)).select("mac", "cluster", "count").persist()
            overwrite_partitions(counts.withColumn("batch_id", F.lit(target).cast("long")), self.targets.counts, ("batch_id",))
            if self.targets.totals:
                state.add_counts(counts, self.targets.totals, self.run, target)
            counts.unpersist()
        finally:
            vectors.unpersist()
            kept.unpersist()
        model = K.model_frame(spark, centers, weights, target)
        K.centers_long(model).coalesce(1).write.mode("overwrite").parquet(self.targets.centers)
        overwrite_partitions(model.coalesce(1), self.targets.model, ("batch_id",))
        self.held = (target, centers, weights)


def start_stream_kmeans(records: DataFrame, targets: StreamKMeansTargets, checkpoint: str, k: int = 5,
                        decay: float = U.DECAY, trigger: dict | None = None, dedup_delay: str = "7 days",
                        seed: int = 42, numbering: Callable[[DataFrame], int] | None = None) -> StreamingQuery:
    """Start streaming k-means from the newest complete model in `targets.model`, or from
    k random centres of weight 0 (drawn with `seed`) when there is none."""
    spark = records.sparkSession
    start = start_version(spark, targets.model, checkpoint, k, seed)
    return (unique_records(records, dedup_delay).writeStream
            .foreachBatch(ModelUpdater(checkpoint, targets, start, k, decay, numbering).update)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"}))
            .start())


def seed_totals(stored_counts: DataFrame, totals: str) -> None:
    """Start running totals from stored per-batch counts (identical rows each count)."""
    state.add_counts(K.cumulative_cluster_counts(stored_counts), totals, "stored", 0)


def cluster_totals(spark: SparkSession, totals: str) -> DataFrame:
    """The running totals per device and cluster."""
    return state.current(spark, totals, S.CLUSTER_COUNT_SCHEMA, ["mac", "cluster"])
