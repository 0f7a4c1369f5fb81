"""Nearest-centre arithmetic as native column expressions.

A k-means model is k small vectors, so its centres are written into the plan
as literals: assigning a report is then a projection inside the scan's tasks,
with no join, no broadcast of a DataFrame and no Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from boxpulse import schema as S


def feature_array(columns: Sequence[str] = S.FEATURES) -> Column:
    """The feature columns as one array<double>, in order."""
    return F.array(*[F.col(c).cast("double") for c in columns])


def squared_distance(features: Column, center: Sequence[float]) -> Column:
    diffs = [features.getItem(i) - F.lit(float(c)) for i, c in enumerate(center)]
    terms = [d * d for d in diffs]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def squared_distances(features: Column, centers: Sequence[Sequence[float]]) -> Column:
    """array<double> of squared Euclidean distances to each centre, in cluster order."""
    return F.array(*[squared_distance(features, c) for c in centers])


def nearest_cluster(distances: Column) -> Column:
    """1-based index of the smallest distance; ties go to the lower cluster number."""
    return F.array_position(distances, F.array_min(distances)).cast("int")
