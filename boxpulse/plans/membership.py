"""Membership jobs: guard, extend, repair and refresh the stored Q and J tables.

New rows are materialised (checkpointed to the shared checkpoint folder)
before they are checked and appended: the anti join that finds new keys
reads the table being appended to, so a lazy plan would find nothing new
once the append has happened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxpulse import schema as S
from boxpulse.operators import membership as M
from boxpulse.session import ensure_checkpoint_dir, scratch_path
from boxpulse.sources.tables import empty_frame, flat_messages
from boxpulse.sources.versions import VersionedTable

DEVICE_KEY = ["mac"]


class WeightSumError(RuntimeError):
    """New membership rows whose weights do not sum to exactly one."""


def guard_table(spark: SparkSession, path: str, schema, k: int) -> tuple[int, bool]:
    """Count the table's distinct clusters; empty it when that is neither 0 nor k."""
    table = VersionedTable(spark, path, schema)
    stored = table.current()
    clusters = M.cluster_count(table.read(stored)).first()["clusters"]
    reset = clusters not in (0, k)
    if reset:
        table.replace(empty_frame(spark, schema), stored)
    return int(clusters), reset


def cluster_count_guard(spark: SparkSession, device_path: str, attribute_path: str, k: int = 4) -> DataFrame:
    """Guard both tables; one row per table: table_name, clusters, reset."""
    rows = [
        ("device_memberships", *guard_table(spark, device_path, S.DEVICE_MEMBERSHIP_SCHEMA, k)),
        ("attribute_memberships", *guard_table(spark, attribute_path, S.ATTRIBUTE_MEMBERSHIP_SCHEMA, k)),
    ]
    return spark.createDataFrame(rows, "table_name string, clusters bigint, reset boolean")


def _check_and_append(new: DataFrame, key: list[str], table: VersionedTable) -> None:
    bad = M.weight_sums(new, key).where(F.col("checksum") != 1).limit(1).count()
    if bad:
        raise WeightSumError(f"new rows for {table.path} do not sum to 1; nothing was written")
    table.append(new)


def extend_device_memberships(spark: SparkSession, flat: DataFrame, table: str, k: int = 4, seed: int = 42) -> DataFrame:
    """Append k random weights for every reporting mac that the table lacks; return only those rows."""
    ensure_checkpoint_dir(spark)
    guard_table(spark, table, S.DEVICE_MEMBERSHIP_SCHEMA, k)
    q = VersionedTable(spark, table, S.DEVICE_MEMBERSHIP_SCHEMA)
    new = M.init_memberships(M.new_devices(flat, q.read()), DEVICE_KEY, k, seed).checkpoint(eager=True)
    _check_and_append(new, DEVICE_KEY, q)
    return new


def extend_attribute_memberships(spark: SparkSession, flat: DataFrame, table: str,
                                 columns: tuple[str, ...] = S.ATTRIBUTE_FIELDS, k: int = 4, seed: int = 42) -> DataFrame:
    """Append k random weights for every attribute value that the table lacks; return only those rows."""
    ensure_checkpoint_dir(spark)
    guard_table(spark, table, S.ATTRIBUTE_MEMBERSHIP_SCHEMA, k)
    j = VersionedTable(spark, table, S.ATTRIBUTE_MEMBERSHIP_SCHEMA)
    keys = M.new_attribute_values(flat, j.read(), columns)
    new = M.init_memberships(keys, M.ATTRIBUTE_KEY, k, seed).select("cluster", "columnName", "value", "pvod")
    new = new.checkpoint(eager=True)
    _check_and_append(new, M.ATTRIBUTE_KEY, j)
    return new


def drop_invalid_devices(spark: SparkSession, table: str) -> DataFrame:
    """Rewrite the device table without the macs whose weights do not sum to 1.

    The kept rows go to files of their own, which then become the table in one
    switch; the version before stays readable. Returns the new content.
    """
    q = VersionedTable(spark, table, S.DEVICE_MEMBERSHIP_SCHEMA)
    stored = q.current()
    return q.read(q.replace(M.valid_device_rows(q.read(stored)), stored))


def added_memberships(devices: DataFrame, attributes: DataFrame) -> DataFrame:
    """New rows of both tables as one: kind device (columnName, value NULL) and kind attribute (mac NULL)."""
    null = F.lit(None).cast("string")
    return devices.select(
        F.lit("device").alias("kind"), "mac", null.alias("columnName"), null.alias("value"), "cluster", "pvod"
    ).unionByName(attributes.select(
        F.lit("attribute").alias("kind"), null.alias("mac"), "columnName", "value", "cluster", "pvod"
    ))


def membership_refresh(spark: SparkSession, messages: DataFrame | VersionedTable, device_table: str, attribute_table: str,
                       k: int = 4, seed: int = 42, columns: tuple[str, ...] = S.ATTRIBUTE_FIELDS,
                       snapshot: str | None = None) -> DataFrame:
    """Snapshot the whole message table, then extend both membership tables.

    The snapshot of a table with versions is its newest version: no row is copied.
    Other rows are copied to `snapshot`. Returns the rows added by this run, see
    `added_memberships`.
    """
    if isinstance(messages, VersionedTable):
        frozen = messages.read(messages.current())
    else:
        snapshot = snapshot or scratch_path(spark, "snapshot")
        messages.write.mode("overwrite").parquet(snapshot)
        frozen = spark.read.parquet(snapshot)
    flat = flat_messages(frozen)
    devices = extend_device_memberships(spark, flat, device_table, k, seed)
    attributes = extend_attribute_memberships(spark, flat, attribute_table, columns, k, seed)
    return added_memberships(devices, attributes)
