"""Failure feed jobs: publish failure lines as they arrive, and keep per-device failure totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from boxpulse.functions.tokens import is_failure_line
from boxpulse.operators.parse import well_formed
from boxpulse.streaming import state
from boxpulse.streaming.sources import unique_records

FAILURE_TOTALS_SCHEMA = T.StructType([
    T.StructField("mac", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("last_received", T.TimestampType()),
])


def kafka_rows(failures: DataFrame) -> DataFrame:
    """Failure lines as Kafka records: the value unchanged, no key, and the record id as a header.

    A batch that a restart repeats is published again; consumers tell its copies by the header.
    """
    header = F.struct(F.lit("record_id").alias("key"), F.col("record_id").cast("string").cast("binary").alias("value"))
    return failures.select("value", F.array(header).alias("headers"))


def to_kafka(failures: DataFrame, servers: str, topic: str) -> None:
    """Publish (record_id, value) to a topic (needs the Kafka connector on the classpath)."""
    (kafka_rows(failures).write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).option("includeHeaders", "true").save())


def _sink_batch(batch: DataFrame, epoch: int, numbers: state.BatchNumbers, run: str, feed: str, counts: str,
                kafka_servers: str | None, topic: str) -> None:
    failures = batch.where(is_failure_line("value")).select("record_id", "value").persist()
    try:
        published = failures.count()
        if published == 0:
            return
        number = numbers.of(batch.sparkSession, epoch)
        state.write_batch(failures, feed, run, number)
        if kafka_servers:
            to_kafka(failures, kafka_servers, topic)
        state.write_batch(batch.sparkSession.createDataFrame([(published,)], "published bigint").coalesce(1), counts, run, number)
    finally:
        failures.unpersist()


def start_failure_sink(records: DataFrame, feed: str, counts: str, checkpoint: str, trigger: dict | None = None,
                       kafka_servers: str | None = None, topic: str = "StbFailure", dedup_delay: str = "7 days") -> StreamingQuery:
    """Publish failure lines unchanged and without key, whether or not they parse.

    The feed table holds (record_id, value) per batch; `counts` records how
    many lines each batch published.
    """
    numbers, run = state.BatchNumbers(checkpoint), state.run_name(checkpoint)
    return (unique_records(records, dedup_delay).writeStream
            .foreachBatch(lambda df, epoch: _sink_batch(df, epoch, numbers, run, feed, counts, kafka_servers, topic))
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "2 seconds"}))
            .start())


def failure_device_batch(batch: DataFrame) -> DataFrame:
    """Per mac in one batch: well-formed failure records and their latest receive time."""
    good = well_formed(batch.where(is_failure_line("value")), keep=("record_id", "received_at"))
    return good.groupBy("mac").agg(F.count(F.lit(1)).alias("failures"), F.max("received_at").alias("last_received"))


def start_failure_device_counts(records: DataFrame, totals: str, checkpoint: str, trigger: dict | None = None,
                                dedup_delay: str = "7 days") -> StreamingQuery:
    """Keep (mac, failures, last_received) current after every batch.

    Each batch writes only its own per-device counts; reading adds them up, and
    `state.fold` merges old ones. A replayed batch adds nothing.
    """
    numbers, name = state.BatchNumbers(checkpoint), state.run_name(checkpoint)

    def run(batch: DataFrame, epoch: int) -> None:
        failures = failure_device_batch(batch).persist()
        try:
            if not failures.isEmpty():
                state.add_counts(failures, totals, name, numbers.of(batch.sparkSession, epoch))
        finally:
            failures.unpersist()

    return (unique_records(records, dedup_delay).writeStream.foreachBatch(run)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "2 seconds"}))
            .start())


def read_failure_totals(spark: SparkSession, totals: str) -> DataFrame:
    return state.current(spark, totals, FAILURE_TOTALS_SCHEMA, ["mac"], ("last_received",))
