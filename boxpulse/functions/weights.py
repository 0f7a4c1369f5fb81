"""Repeatable random membership weights that sum to exactly one.

Stick breaking: starting from remaining = 1, cluster i < k takes
remaining x u_i and cluster k takes what is left, so the mean weight of
cluster i is 2^-i (and 2^-(k-1) for the last one). Weights are computed in
whole units of 1e-10, the resolution of the stored decimal(11,10), so the k
decimals of every key add up to exactly 1. Each draw u_i is a keyed hash of
(seed, key, i): the same seed gives the same weights, on any number of tasks,
and every key draws independently. No join and no UDF is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# pvod is decimal(11,10): weights are whole multiples of 1e-10.
UNITS = 10 ** 10
# Bits of each uniform draw; UNITS * 2^28 still fits a signed 64-bit integer.
DRAW_BITS = 28
WEIGHT_TYPE = "decimal(11,10)"


def uniform_draw(seed: int, keys: list[Column], i: Column) -> Column:
    """A hash-based draw in [0, 2^DRAW_BITS), a fixed function of (seed, key, i)."""
    return F.pmod(F.xxhash64(F.lit(seed), *keys, i), F.lit(1 << DRAW_BITS))


def stick_breaking_units(keys: list[Column], k: int, seed: int) -> Column:
    """Array of k weights in units of 1e-10 (longs) that sum to exactly UNITS."""
    if k < 1:
        raise ValueError("k must be at least 1")
    if k == 1:
        return F.array(F.lit(UNITS).cast("long"))
    init = F.struct(F.lit(UNITS).cast("long").alias("rest"), F.array().cast("array<long>").alias("w"))

    def step(acc: Column, i: Column) -> Column:
        take = F.shiftright(acc["rest"] * uniform_draw(seed, keys, i), DRAW_BITS)
        return F.struct((acc["rest"] - take).alias("rest"), F.array_append(acc["w"], take).alias("w"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(k - 1)), init, step, lambda acc: F.array_append(acc["w"], acc["rest"]))


def units_to_weight(units: Column) -> Column:
    """Exact decimal(11,10) of a whole number of 1e-10 units."""
    return (units.cast("decimal(20,0)") / F.lit(UNITS).cast("decimal(11,0)")).cast(WEIGHT_TYPE)
