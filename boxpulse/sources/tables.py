"""Stored tables: reading, flattening and nesting messages, and appends.

Tables are Parquet folders addressed by path, or tables known to the catalog
by name. Appends add files. Tables that are replaced, merged or read while
they change have versions, see `boxpulse.sources.versions`.
"""

from __future__ import annotations

from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxpulse import schema as S
from boxpulse.sources.versions import read_stored


def table_path(folder: str, name: str) -> str:
    """Path of table `name` inside a folder of `<name>.parquet` tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_stored(spark, table_path(folder, name))


def flat_messages(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The nested message table as its 47 fields, in token order.

    A NULL struct gives NULL fields. Columns named in `keep` come first.
    """
    fields = [F.col(f"{S.STRUCT_NAMES[f.struct]}.{f.name}").alias(f.name) for f in S.FIELDS]
    return messages.select(*keep, *fields)


@cache
def _structs() -> tuple[Column, ...]:
    return tuple(
        F.struct(*[F.col(f.name).cast(S.SPARK_TYPES[f.kind]).alias(f.name) for f in S.FIELDS if f.struct == i]).alias(name)
        for i, name in enumerate(S.STRUCT_NAMES))


def nest_messages(flat: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Pack the 47 flat fields into the three stored structs (never NULL)."""
    return flat.select(*keep, *_structs())


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def append_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append rows; the table is created on first write."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_named_table(df: DataFrame, name: str) -> None:
    """Append rows, matched by column name, to a catalog table; it is created on first write."""
    df.write.mode("append").format("parquet").saveAsTable(name)


def overwrite_partitions(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> None:
    """Replace only the partitions present in `df`: a replayed batch rewrites itself."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by).parquet(path))


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at `path`, or an empty frame of `schema` when it was never written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return empty_frame(spark, schema)
        raise
