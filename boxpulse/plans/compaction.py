"""Maintenance of the message table: few large files, every report once."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from boxpulse import schema as S
from boxpulse.sources.tables import flat_messages, nest_messages
from boxpulse.sources.versions import ROWS_PER_FILE, VersionedTable, read_stored


def compact_messages(spark: SparkSession, table: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite a message table without reports stored twice; return it as 47 flat fields.

    Reports are the same when all 47 fields are (a NULL struct equals one whose
    fields are all NULL). Readers see the table as it was until the new version is
    complete. Should rows be added meanwhile, nothing is replaced and the job fails.

    The table of an ingest stream tells equal reports apart by their record_id and
    is refused; `boxpulse.streaming.ingest.compact_ingest_table` merges its files.
    """
    if "record_id" in read_stored(spark, table).columns:
        raise ValueError(f"{table} is the table of an ingest stream; merge its files with compact_ingest_table")
    stored = VersionedTable(spark, table, S.MESSAGE_SCHEMA)
    base = stored.current()
    reports = flat_messages(stored.read(base)).distinct().coalesce(max(1, ceil(base.rows / rows_per_file)))
    stored.replace(nest_messages(reports), base)
    return flat_messages(stored.read())
