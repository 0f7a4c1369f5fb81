"""Which records have been stored: an index of record ids, checked before a batch is.

A record can be read again at any time: after a consumer lost its place, or
by another job. Ids count up within a stream partition, so the range of ids in
each part of the index settles most batches without a read. Where ranges
overlap, only those parts are looked up. A few ids are looked up through the Bloom
filters of the Parquet files, many by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boxpulse.sources.versions import Part, Version, VersionedTable
from boxpulse.streaming.sources import KAFKA_OFFSET_BITS

SCHEMA = T.StructType([T.StructField("record_id", T.LongType())])

Ranges = dict[str, list[int]]


def stream_partition(record_id: str = "record_id"):
    """The part of a record id above the offset, as text."""
    return F.shiftright(record_id, KAFKA_OFFSET_BITS).cast("string")


def joined(ranges: list[Ranges]) -> Ranges:
    """For each stream partition, the range that covers those of all parts."""
    out: Ranges = {}
    for part in ranges:
        for name, (low, high) in part.items():
            have = out.get(name, [low, high])
            out[name] = [min(low, have[0]), max(high, have[1])]
    return out


def overlap(a: Ranges, b: Ranges) -> bool:
    return any(name in b and low <= b[name][1] and b[name][0] <= high for name, (low, high) in a.items())


class RecordIndex:
    """The ids of all records that ingest jobs have finished with."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, SCHEMA, looked_up=("record_id",))

    def stored_among(self, records: DataFrame, ranges: Ranges, version: Version) -> DataFrame | None:
        """Ids in `version` of the index, among them all that `records` (which lie in `ranges`) has; None if there are none."""
        parts = [p for p in version.parts if overlap(ranges, p.notes)]
        if not parts:
            return None
        held = joined([p.notes for p in parts])
        within = F.lit(False)
        for name, (low, high) in held.items():
            within = within | ((stream_partition() == name) & F.col("record_id").between(low, high))
        asked = records.select("record_id").where(within)
        return self.table.holding(asked, "record_id", parts)

    def write(self, records: DataFrame, ranges: Ranges) -> Part:
        """Write the ids of a batch; they count once `table.add` makes them visible."""
        return self.table.write(records.select("record_id").sortWithinPartitions("record_id"), notes=ranges)

    def compact(self) -> Version:
        return self.table.compact(merge=lambda ids: ids.sort("record_id"), notes=joined)
