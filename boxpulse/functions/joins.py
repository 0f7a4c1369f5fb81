"""Joins against a side that is usually small, with its size checked first.

A join on few distinct keys (such as a cluster number) is hopeless as a
shuffle join: each key lands in one task. The small side is broadcast when
its measured size is within a bound; beyond it, both sides are salted so
the hot keys spread over many tasks and the join stays a plain equi-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in bytes of its rows written as JSON, that is broadcast to every task.
BROADCAST_MAX_BYTES = 200_000_000
# Copies of the small side when it is too large to broadcast.
SALT_BUCKETS = 64


def join_small(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
               max_bytes: int = BROADCAST_MAX_BYTES, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """`big.join(small, on, how)` for how in inner, left, left_semi, left_anti."""
    size = small.agg(F.sum(F.octet_length(F.to_json(F.struct(*small.columns))))).first()[0] or 0
    if size <= max_bytes:
        return big.join(F.broadcast(small), on, how)
    salt = "__salt"
    salted_big = big.withColumn(salt, F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(salt_buckets)))
    copies = small.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
    return salted_big.join(copies, on + [salt], how).drop(salt)
