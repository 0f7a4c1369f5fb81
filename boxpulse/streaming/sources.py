"""Raw record streams: folders of record files, or a Kafka topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxpulse import schema as S

# Bits of a Kafka offset in the record id; the partition number fills the bits above.
KAFKA_OFFSET_BITS = 40


def record_stream(spark: SparkSession, folder: str, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Records (record_id, topic, partition_id, record_key, value, received_at) from files
    arriving in `folder`, read with a fixed schema (never inferred)."""
    reader = spark.readStream.schema(S.LINE_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.load(folder).select(*S.LINE_SCHEMA.fieldNames())


def kafka_record_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Records from a Kafka topic (needs the Kafka connector on the classpath).

    record_id combines partition and offset, so it is unique per topic and a
    re-read record keeps its id; the key is kept as record_key and ignored.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(
        (F.shiftleft(F.col("partition").cast("long"), KAFKA_OFFSET_BITS) + F.col("offset")).alias("record_id"),
        F.col("topic"),
        F.col("partition").cast("int").alias("partition_id"),
        F.col("key").cast("string").alias("record_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("received_at"),
    )


def unique_records(records: DataFrame, delay: str = "7 days") -> DataFrame:
    """Drop redelivered copies (same record_id) that are read within `delay` of the first.

    The delay counts from when the job reads a record, not from received_at: a
    record is never late, in whatever order files or partitions arrive. The
    state holds one key per record id and forgets it after the delay.
    """
    clock = "__read_at"
    return (records.withColumn(clock, F.current_timestamp()).withWatermark(clock, delay)
            .dropDuplicatesWithinWatermark(["record_id"]).drop(clock))
