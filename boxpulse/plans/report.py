"""The statistics report written as one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boxpulse.operators.profile import statistics_report


def write_statistics_report(spark: SparkSession, flat: DataFrame, path: str) -> DataFrame:
    """Compute the report and replace the table at `path` with it.

    The sections scan the message table separately, each reading only the
    columns it needs; that is cheaper than caching all 47 fields of a large table.
    """
    statistics_report(flat).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
