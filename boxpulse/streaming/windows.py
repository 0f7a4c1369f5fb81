"""Live failure monitor: per hour, playback failures by region and by channel.

Trouble in one region or on one channel points to the network; a few devices
failing on their own point to the boxes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from boxpulse.operators.membership import attribute_pairs
from boxpulse.operators.parse import well_formed
from boxpulse.streaming import state
from boxpulse.streaming.sources import unique_records

PLACES = ("regionId", "streamAddr")
DEVICE_HOUR = ["hour", "columnName", "value", "mac"]
DEVICE_HOUR_SCHEMA = T.StructType([
    T.StructField("hour", T.TimestampType()),
    T.StructField("columnName", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("mac", T.StringType()),
    T.StructField("reports", T.LongType()),
    T.StructField("failures", T.LongType()),
])


def device_hours(batch: DataFrame) -> DataFrame:
    """Reports and failures of a batch per UTC hour of device time, region or channel, and device."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("mesDate") / 3600) * 3600)
    reports = well_formed(batch).select(hour.alias("hour"), "mac", (F.col("bufUnderruns") > 0).alias("failed"), *PLACES)
    return attribute_pairs(reports, PLACES, keep=("hour", "mac", "failed")).groupBy(*DEVICE_HOUR).agg(
        F.count(F.lit(1)).alias("reports"), F.count_if("failed").alias("failures"))


def start_failure_windows(records: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                          dedup_delay: str = "7 days") -> StreamingQuery:
    """Keep the counts behind `read_failure_windows` current after every batch.

    A batch writes only its own counts, so late reports still reach their hour,
    and a replayed batch adds nothing. `state.fold` merges old batches.
    """
    numbers, name = state.BatchNumbers(checkpoint), state.run_name(checkpoint)

    def run(batch: DataFrame, epoch: int) -> None:
        counts = device_hours(batch).persist()
        try:
            if not counts.isEmpty():
                state.add_counts(counts, table, name, numbers.of(batch.sparkSession, epoch))
        finally:
            counts.unpersist()

    return (unique_records(records, dedup_delay).writeStream.foreachBatch(run)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"}))
            .start())


def read_failure_windows(spark: SparkSession, table: str) -> DataFrame:
    """Per hour and region or channel: reports, failures, and how many devices report and fail."""
    per_device = state.current(spark, table, DEVICE_HOUR_SCHEMA, DEVICE_HOUR)
    return per_device.groupBy("hour", "columnName", "value").agg(
        F.sum("reports").alias("reports"),
        F.sum("failures").alias("failures"),
        F.count(F.lit(1)).alias("devices"),
        F.count_if(F.col("failures") > 0).alias("failing_devices"),
    )
