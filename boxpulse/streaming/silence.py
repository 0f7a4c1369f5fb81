"""Live watch for devices that stop reporting.

Each batch notes when every device was first and last heard in each hour.
These notes can be joined in any order and any number of times, so late files,
copies and replays need no care, and a silence shows while it lasts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from boxpulse.operators.parse import well_formed
from boxpulse.sources.versions import VersionedTable
from boxpulse.streaming import state

HEARD_SCHEMA = T.StructType([
    T.StructField("mac", T.StringType()),      # NULL: any record, well-formed or not
    T.StructField("hour", T.LongType()),       # hours since 1970
    T.StructField("first", T.TimestampType()),
    T.StructField("last", T.TimestampType()),
])


def _joined(heard: DataFrame) -> DataFrame:
    return heard.groupBy("mac", "hour").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def heard_in(batch: DataFrame) -> DataFrame:
    """When each device, and any sender at all, was heard in each hour of a batch, by receive time."""
    reports = well_formed(batch, keep=("received_at",)).select("mac", "received_at")
    times = reports.unionByName(batch.select(F.lit(None).cast("string").alias("mac"), "received_at"))
    return _joined(times.select("mac", F.floor(F.unix_seconds("received_at") / 3600).alias("hour"),
                                F.col("received_at").alias("first"), F.col("received_at").alias("last")))


def start_silence_watch(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the notes behind `read_silences` current after every batch."""
    def run(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        VersionedTable(spark, table, HEARD_SCHEMA).append(heard_in(batch), state.stream_name(spark, checkpoint), epoch)

    return (records.writeStream.foreachBatch(run)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"}))
            .start())


def compact_silence_watch(spark: SparkSession, table: str) -> None:
    """Join the notes of small batches; it may run beside the stream."""
    VersionedTable(spark, table, HEARD_SCHEMA).compact(merge=_joined)


def read_silences(spark: SparkSession, table: str, limit: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """(mac, silent_since, back_at) for every stretch longer than `limit` without a report of a device.

    back_at is NULL while the silence lasts, which is judged by the newest record of
    any sender. The limit must be an hour or more: shorter pauses are not noted.
    """
    if limit < dt.timedelta(hours=1):
        raise ValueError("the limit must be an hour or more")
    heard = _joined(VersionedTable(spark, table, HEARD_SCHEMA).read())
    newest = heard.agg(F.max("last")).scalar()
    back = F.lead("first").over(Window.partitionBy("mac").orderBy("hour"))
    pauses = heard.where("mac IS NOT NULL").select("mac", F.col("last").alias("silent_since"), back.alias("back_at"))
    return pauses.where(F.coalesce("back_at", newest) > F.col("silent_since") + F.lit(limit))
