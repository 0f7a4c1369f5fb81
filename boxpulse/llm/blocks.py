"""Arrow record batches as blocks of documents: ids, UTF-8 texts and words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxpulse.session import scratch_path

# Texts handed to a numpy step at once, in bytes.
BLOCK_BYTES = 16 << 20


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null counts as empty."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return [text or b"" for text in column.cast(kind).to_pylist()]


def words(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z only) words: runs of bytes other than space and 0x09-0x0D."""
    return text.lower().split()


def blocks(batches: Iterator[pa.RecordBatch], block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """(ids, texts) of the first two columns, at most about `block_bytes` of text at a time.

    A single longer text forms a block of its own.
    """
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype="i8")
        start = 0
        while start < len(ids):
            limit = (ends[start - 1] if start else 0) + block_bytes
            end = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
            yield ids[start:end], utf8(batch.column(1)[start:end])
            start = end


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to the shared scratch folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_text_result(docs: DataFrame, name: str, kind: str, compute: Callable[[list[bytes]], pa.Array]) -> DataFrame:
    """`docs` and a column `name` of SQL type `kind`, computed from the UTF-8 texts of each record batch.

    The other columns pass through unchanged, whatever their names and types;
    one that is called `name` already is replaced.
    """
    kept = [c for c in docs.columns if c != name]
    plain = docs.select(F.col("text"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(kept)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], compute(utf8(batch.column(0)))],
                                             [*batch.schema.names[1:], "result"])

    schema = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in plain.schema.fields[1:])
    return plain.mapInArrow(run, f"{schema}result {kind}").select(
        *[F.col(f"c{i}").alias(c) for i, c in enumerate(kept)], F.col("result").alias(name))
