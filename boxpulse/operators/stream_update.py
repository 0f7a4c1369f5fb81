"""One streaming k-means step with exponential forgetting.

The batch is assigned to the current centres on the executors and reduced to
a count and a vector sum per cluster (k rows); the k-centre model is then
updated on the driver, as in any mini-batch k-means:

1. every weight decays, w = decay x w;
2. where the batch has m > 0 vectors with sum s: centre = (centre x w + s) / (w + m), w = w + m;
3. if the smallest weight is below 1e-8 times the largest, the two clusters
   share their total weight and the smallest restarts next to the largest,
   at x - p with the largest at x + p, p = 1e-14 x max(|x|, 1) per coordinate.

An empty batch changes nothing (no decay).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxpulse import schema as S
from boxpulse.functions.distance import nearest_cluster, squared_distances
from boxpulse.operators.kmeans import Centers

DECAY = 0.8
# Relative weight below which the smallest cluster is restarted beside the largest.
SPLIT_RATIO = 1e-8
# Relative offset between the two halves of a split cluster.
SPLIT_OFFSET = 1e-14


@dataclass
class BatchStats:
    counts: list[int]
    sums: list[list[float]]


def batch_stats(vectors: DataFrame, centers: Centers) -> BatchStats:
    """Count and vector sum per nearest centre; k rows come back to the driver."""
    dim = len(centers[0])
    cluster = nearest_cluster(squared_distances(F.col("features"), centers))
    per = vectors.select(cluster.alias("cluster"), "features").groupBy("cluster").agg(
        F.count(F.lit(1)).alias("m"), *[F.sum(F.col("features").getItem(i)).alias(f"s{i}") for i in range(dim)]
    )
    counts = [0] * len(centers)
    sums = [[0.0] * dim for _ in centers]
    for r in per.collect():
        i = r["cluster"] - 1
        counts[i] = int(r["m"])
        sums[i] = [float(r[f"s{j}"]) for j in range(dim)]
    return BatchStats(counts, sums)


def apply_update(centers: Centers, weights: list[float], stats: BatchStats, decay: float = DECAY) -> tuple[Centers, list[float]]:
    """The update rule on a k-centre model; returns new centres and weights."""
    if sum(stats.counts) == 0:
        return [list(c) for c in centers], list(weights)
    new_w = [w * decay for w in weights]
    new_c = [list(c) for c in centers]
    for i, m in enumerate(stats.counts):
        if m > 0:
            w = new_w[i]
            new_c[i] = [(c * w + s) / (w + m) for c, s in zip(new_c[i], stats.sums[i])]
            new_w[i] = w + m
    largest_w, smallest_w = max(new_w), min(new_w)
    if smallest_w < SPLIT_RATIO * largest_w:
        largest, smallest = new_w.index(largest_w), new_w.index(smallest_w)
        shared = (largest_w + smallest_w) / 2.0
        new_w[largest] = new_w[smallest] = shared
        x = new_c[largest]
        p = [SPLIT_OFFSET * max(abs(v), 1.0) for v in x]
        new_c[largest] = [v + d for v, d in zip(x, p)]
        new_c[smallest] = [v - d for v, d in zip(x, p)]
    return new_c, new_w


def update(vectors: DataFrame, centers: Centers, weights: list[float], decay: float = DECAY) -> tuple[Centers, list[float], int]:
    """One step over a batch of vectors; also returns the batch's vector count."""
    stats = batch_stats(vectors, centers)
    new_c, new_w = apply_update(centers, weights, stats, decay)
    return new_c, new_w, sum(stats.counts)


FEATURE_DIM = len(S.FEATURES)
