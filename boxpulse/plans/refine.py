"""Soft-membership refinement job: fit Q and J to the count matrix with EM."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from boxpulse import schema as S
from boxpulse.operators import membership as M
from boxpulse.operators import refine as RF
from boxpulse.session import ensure_checkpoint_dir


@dataclass
class Refinement:
    q: DataFrame                  # mac, w: device memberships (k weights summing to 1)
    j: DataFrame                  # columnName, value, w: attribute memberships (k weights summing to 1)
    fits: list[float] = field(default_factory=list)   # log-likelihood before each step


def refine_memberships(spark: SparkSession, flat: DataFrame, q_table: DataFrame, j_table: DataFrame,
                       k: int = 4, iterations: int = 10, seed: int = 42, tolerance: float = 1e-9,
                       columns: tuple[str, ...] = S.ATTRIBUTE_FIELDS) -> Refinement:
    """Start from the stored memberships (fresh random weights where a key has no valid set) and run
    up to `iterations` EM steps, stopping early once the log-likelihood improves by less than
    `tolerance` relative. Every step's Q and value profiles are checkpointed, so the plan stays
    short; J feeds no later step and is stored once, from the last step."""
    ensure_checkpoint_dir(spark)
    counts = M.device_attribute_counts(flat, columns).checkpoint()
    devices = counts.select("mac").distinct()
    values = counts.select(*M.ATTRIBUTE_KEY).distinct()
    q = RF.starting_weights(devices, q_table, ["mac"], k, seed).checkpoint()
    j = RF.starting_weights(values, j_table, M.ATTRIBUTE_KEY, k, seed).checkpoint()
    b = RF.initial_profiles(counts, j, k).checkpoint()
    fits: list[float] = []
    for i in range(iterations):
        out = RF.step(counts, q, b, k)
        fits.append(float(out.fit.first()["fit"]))
        q, b = out.q.checkpoint(), out.b.checkpoint()
        done = i == iterations - 1 or (len(fits) > 1 and abs(fits[-1] - fits[-2]) <= tolerance * abs(fits[-2]))
        if done:
            j = out.j.checkpoint()
        out.cached.unpersist()
        if done:
            break
    return Refinement(q, j, fits)
