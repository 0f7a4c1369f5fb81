"""Streaming membership job: new devices and attribute values get weights as they appear.

The stream itself remembers which keys it has seen, so a batch hands on only keys
that are new to it, usually none, and only those are looked up in the stored
tables. What a batch costs follows its records, not the size of those tables.

A batch first writes the rows it is going to add to its own partition of a
log, then appends them to the stored tables, which remember the batch. A replayed
batch takes its rows from that log and appends them where they are still
lacking, so a stop between two writes neither loses a key nor adds one twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from boxpulse import schema as S
from boxpulse.operators import membership as M
from boxpulse.operators.parse import well_formed
from boxpulse.plans.membership import DEVICE_KEY, WeightSumError, added_memberships, cluster_count_guard
from boxpulse.sources.tables import read_if_exists
from boxpulse.sources.versions import VersionedTable
from boxpulse.streaming import state

ADDED_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("mac", T.StringType()),
    T.StructField("columnName", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("cluster", T.IntegerType()),
    T.StructField("pvod", T.DecimalType(11, 10)),
])


@dataclass(frozen=True)
class MembershipTargets:
    devices: str       # stored device memberships
    attributes: str    # stored attribute memberships
    added: str         # log of the rows that streams added, partitioned by run and batch_id

    def device_table(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(spark, self.devices, S.DEVICE_MEMBERSHIP_SCHEMA, looked_up=("mac",))

    def attribute_table(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(spark, self.attributes, S.ATTRIBUTE_MEMBERSHIP_SCHEMA, looked_up=("value",))


def read_added(spark: SparkSession, targets: MembershipTargets) -> DataFrame:
    """Every row that streams added to either stored table."""
    return read_if_exists(spark, targets.added, ADDED_SCHEMA).select(*ADDED_SCHEMA.fieldNames())


def _logged(spark: SparkSession, targets: MembershipTargets, run: str, number: int) -> DataFrame:
    parts = [T.StructField(state.RUN, T.StringType()), T.StructField(state.BATCH, T.LongType())]
    log = read_if_exists(spark, targets.added, T.StructType([*ADDED_SCHEMA.fields, *parts]))
    return log.where((F.col(state.RUN) == run) & (F.col(state.BATCH) == number)).select(*ADDED_SCHEMA.fieldNames())


def reported_keys(lines: DataFrame, columns: tuple[str, ...] = S.ATTRIBUTE_FIELDS) -> DataFrame:
    """(columnName, value) of the well-formed lines' devices (columnName `mac`) and attribute values, each once."""
    return M.attribute_pairs(well_formed(lines), ("mac", *columns)).dropDuplicates()


def _lacking(keys: DataFrame, table: VersionedTable, key: list[str]) -> DataFrame:
    """Keys without a row in the table. The last column of `key` finds the few rows to look at."""
    stored = table.holding(keys, key[-1])
    return keys if stored is None else M.missing_keys(keys, stored, key)


def extend_from_keys(keys: DataFrame, number: int, targets: MembershipTargets, run: str, k: int = 4, seed: int = 42) -> None:
    """Give each of the `reported_keys` that the stored tables lack k random weights. A run's numbers rise."""
    spark = keys.sparkSession
    devices, attributes = targets.device_table(spark), targets.attribute_table(spark)
    if _logged(spark, targets, run, number).isEmpty():
        macs = keys.where("columnName = 'mac'").select(F.col("value").alias("mac"))
        new = added_memberships(
            M.init_memberships(_lacking(macs, devices, DEVICE_KEY), DEVICE_KEY, k, seed),
            M.init_memberships(_lacking(keys.where("columnName <> 'mac'"), attributes, M.ATTRIBUTE_KEY), M.ATTRIBUTE_KEY, k, seed)).persist()
        try:
            if new.isEmpty():
                return
            if not M.weight_sums(new, ["kind", *DEVICE_KEY, *M.ATTRIBUTE_KEY]).where(F.col("checksum") != 1).isEmpty():
                raise WeightSumError("new membership rows do not sum to 1; nothing was written")
            state.write_batch(new, targets.added, run, number)
        finally:
            new.unpersist()
    rows = _logged(spark, targets, run, number)
    devices.append(rows.where("kind = 'device'"), run, number)
    attributes.append(rows.where("kind = 'attribute'"), run, number)


def start_stream_memberships(records: DataFrame, targets: MembershipTargets, checkpoint: str, k: int = 4, seed: int = 42,
                             columns: tuple[str, ...] = S.ATTRIBUTE_FIELDS, trigger: dict | None = None) -> StreamingQuery:
    """Start the job; a stored table whose cluster count is neither 0 nor k is emptied first.

    A key that is removed from a stored table later gets no new weights from a
    stream that has seen it; a new checkpoint looks at all keys again.
    """
    cluster_count_guard(records.sparkSession, targets.devices, targets.attributes, k)

    def run(keys: DataFrame, epoch: int) -> None:
        kept = keys.persist()
        try:
            if not kept.isEmpty():
                extend_from_keys(kept, epoch, targets, state.stream_name(kept.sparkSession, checkpoint), k, seed)
        finally:
            kept.unpersist()

    return (reported_keys(records, columns).writeStream.foreachBatch(run)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"}))
            .start())
