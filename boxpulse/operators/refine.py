"""Refine soft memberships from the count matrix N with a latent-class model, fitted by EM.

Each report of device d shows value v of an attribute column; the model says
the report comes from a cluster c drawn with probability Q(d, c), and the
value from that cluster's value profile B(c, v) (which sums to 1 over the
values of each column). For every count n(d, v) the E-step gives the
responsibility

    r(d, v, c) = Q(d, c) B(c, v) / sum over c' of Q(d, c') B(c', v),

and the M-step re-estimates

    Q'(d, c) = sum_v n(d, v) r(d, v, c) / sum_v n(d, v)
    B'(c, v) = S(c, v) / sum of S(c, v') over the values v' of v's column,
               with S(c, v) = sum_d n(d, v) r(d, v, c).

The attribute memberships J reported and stored are the posterior cluster
weights of each value, J(c, v) = S(c, v) / sum_d n(d, v), which sum to 1 per
value like the stored table. Each step also reports the log-likelihood
sum n(d, v) log(sum_c Q(d, c) B(c, v)) of the weights it started from; EM
never lowers it.

Weights are k-element arrays per key, so a step is a join of N with the
value profiles (small, size checked), one shuffle join with Q on mac, and
aggregates combined map-side; a value reported by nearly every device does
not concentrate work in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxpulse.functions.joins import join_small
from boxpulse.operators.membership import ATTRIBUTE_KEY, clusters_present, init_memberships


def weight_arrays(table: DataFrame, key: list[str], k: int) -> DataFrame:
    """(key..., w array<double>) for keys whose stored rows are exactly one per cluster 1..k, summing to 1."""
    per_key = table.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"),
        clusters_present(k).alias("present"),
        F.sum("pvod").alias("total"),
        *[F.sum(F.when(F.col("cluster") == c, F.col("pvod"))).cast("double").alias(f"w{c}") for c in range(1, k + 1)],
    )
    valid = per_key.where((F.col("rows") == k) & (F.col("present") == k) & (F.col("total") == 1))
    return valid.select(*key, F.array(*[F.col(f"w{c}") for c in range(1, k + 1)]).alias("w"))


def starting_weights(keys: DataFrame, stored: DataFrame, key: list[str], k: int, seed: int) -> DataFrame:
    """Stored weights where a key has a complete valid set, fresh random weights elsewhere."""
    kept = weight_arrays(stored, key, k).join(keys, key, "left_semi")
    missing = keys.join(kept.select(*key), key, "left_anti")
    fresh = weight_arrays(init_memberships(missing, key, k, seed), key, k)
    return kept.unionByName(fresh)


def _times(arr: str, scalar: Column) -> Column:
    return F.transform(arr, lambda x: x * scalar)


def _elementwise_sums(col: str, k: int) -> list[Column]:
    return [F.sum(F.col(col)[i]) for i in range(k)]


def value_profiles(per_value: DataFrame, k: int) -> DataFrame:
    """B(c, v) from per-value cluster mass S (columnName, value, s array): normalise each cluster within its column."""
    col_totals = per_value.groupBy("columnName").agg(F.array(*_elementwise_sums("s", k)).alias("t"))
    joined = per_value.join(F.broadcast(col_totals), "columnName")
    b = F.zip_with("s", "t", lambda s, t: F.when(t > 0, s / t).otherwise(F.lit(0.0)))
    return joined.select(*ATTRIBUTE_KEY, b.alias("b"))


def initial_profiles(counts: DataFrame, j: DataFrame, k: int) -> DataFrame:
    """B from attribute memberships J by Bayes' rule: B(c, v) proportional to J(c, v) n(v) within a column."""
    n_v = counts.groupBy(*ATTRIBUTE_KEY).agg(F.sum("count").alias("n"))
    mass = n_v.join(j, ATTRIBUTE_KEY).select(*ATTRIBUTE_KEY, _times("w", F.col("n").cast("double")).alias("s"))
    return value_profiles(mass, k)


@dataclass
class Step:
    q: DataFrame          # new device memberships
    b: DataFrame          # new value profiles
    j: DataFrame          # posterior cluster weights of each value
    fit: DataFrame        # one row: log-likelihood of the weights the step started from
    cached: DataFrame     # the persisted responsibilities; unpersist once the outputs are stored


def step(counts: DataFrame, q: DataFrame, b: DataFrame, k: int) -> Step:
    """One EM step over the count matrix."""
    nb = join_small(counts.select("mac", *ATTRIBUTE_KEY, "count"), b, ATTRIBUTE_KEY, "inner")
    nqb = nb.join(q.select("mac", F.col("w").alias("qw")), "mac")
    prod = F.zip_with("qw", "b", lambda x, y: x * y)
    total = F.aggregate(prod, F.lit(0.0), lambda acc, x: acc + x)
    resp = F.when(total > 0, F.transform(prod, lambda x: F.col("count") * x / total)).otherwise(
        F.array_repeat(F.col("count") / F.lit(float(k)), k))
    weighted = nqb.select("mac", *ATTRIBUTE_KEY, "count", resp.alias("r"),
                          F.when(total > 0, F.col("count") * F.log(total)).alias("fit")).persist()
    new_q = weighted.groupBy("mac").agg(F.array(*_elementwise_sums("r", k)).alias("s"), F.sum("count").alias("n"))
    new_q = new_q.select("mac", _times("s", 1.0 / F.col("n")).alias("w"))
    per_value = weighted.groupBy(*ATTRIBUTE_KEY).agg(F.array(*_elementwise_sums("r", k)).alias("s"), F.sum("count").alias("n"))
    new_j = per_value.select(*ATTRIBUTE_KEY, _times("s", 1.0 / F.col("n")).alias("w"))
    new_b = value_profiles(per_value.select(*ATTRIBUTE_KEY, "s"), k)
    fit = weighted.agg(F.coalesce(F.sum("fit"), F.lit(0.0)).alias("fit"))
    return Step(new_q, new_b, new_j, fit, weighted)


def as_long(q: DataFrame, j: DataFrame) -> DataFrame:
    """Both weight tables as rows: kind, mac, columnName, value, cluster, weight."""
    null = F.lit(None).cast("string")
    devices = q.select(F.lit("device").alias("kind"), "mac", null.alias("columnName"), null.alias("value"),
                       F.posexplode("w").alias("pos", "weight"))
    attributes = j.select(F.lit("attribute").alias("kind"), null.alias("mac"), "columnName", "value",
                          F.posexplode("w").alias("pos", "weight"))
    both = devices.unionByName(attributes)
    return both.select("kind", "mac", "columnName", "value", (F.col("pos") + 1).cast("int").alias("cluster"), "weight")
