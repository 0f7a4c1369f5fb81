"""Batch k-means on the 14 unscaled quality features, and the model tables.

Vectors are arrays of 14 doubles in feature order. A model is a list of k
centres; clusters are numbered from 1 everywhere (stored centres, assignments
and counts join without an offset).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from boxpulse import schema as S
from boxpulse.functions.distance import feature_array, nearest_cluster, squared_distances
from boxpulse.operators.membership import attribute_pairs

Centers = list[list[float]]


def feature_vectors(flat: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """mac and the 14 features of every report; rows with a NULL feature or mac are left out."""
    complete = F.col("mac").isNotNull()
    for c in S.FEATURES:
        complete = complete & F.col(c).isNotNull()
    return flat.where(complete).select(*keep, "mac", feature_array().alias("features"))


def sentinel_to_zero(vectors: DataFrame) -> DataFrame:
    """Vectors with every element exactly -1 replaced by 0; other values stay."""
    return vectors.withColumn("features", F.transform("features", lambda x: F.when(x == -1.0, F.lit(0.0)).otherwise(x)))


def newest_complete_model(model_state: DataFrame, k: int = 5) -> DataFrame:
    """The k rows of the greatest batch_id that has a row for every cluster 1..k.

    Later versions whose write was cut short are ignored. model_state holds k
    rows per version, so the per-version check is a small aggregate.
    """
    complete = (model_state.where(F.col("cluster").between(1, k)).groupBy("batch_id")
                .agg(F.count_distinct("cluster").alias("n")).where(F.col("n") == k))
    newest = complete.agg(F.max("batch_id")).scalar()
    rows = model_state.where((F.col("batch_id") == newest) & F.col("cluster").between(1, k))
    return rows.dropDuplicates(["cluster"]).select("batch_id", "cluster", "center", "weight")


def collect_model(model: DataFrame) -> tuple[Centers, list[float], int | None]:
    """Centres and weights ordered by cluster, and the version. A model is k rows."""
    rows = sorted(model.select("batch_id", "cluster", "center", "weight").collect(), key=lambda r: r["cluster"])
    version = rows[0]["batch_id"] if rows else None
    return [list(r["center"]) for r in rows], [float(r["weight"]) for r in rows], version


def model_frame(spark: SparkSession, centers: Centers, weights: Sequence[float], batch_id: int) -> DataFrame:
    data = [(int(batch_id), i + 1, [float(x) for x in c], float(w)) for i, (c, w) in enumerate(zip(centers, weights))]
    return spark.createDataFrame(data, S.MODEL_SCHEMA)


def random_centers(k: int, seed: int, dim: int = len(S.FEATURES)) -> Centers:
    """k centres with coordinates drawn from a standard normal distribution, repeatable by seed.

    A streaming model starts from these with weight 0, so the first batch
    moves every cluster that receives points to those points' mean.
    """
    rng = np.random.default_rng(seed)
    return [[float(x) for x in row] for row in rng.standard_normal((k, dim))]


def centers_frame(spark: SparkSession, centers: Centers) -> DataFrame:
    schema = T.StructType([T.StructField("cluster", T.IntegerType()), T.StructField("center", T.ArrayType(T.DoubleType()))])
    return spark.createDataFrame([(i + 1, [float(x) for x in c]) for i, c in enumerate(centers)], schema)


def centers_long(model: DataFrame) -> DataFrame:
    """Centres in long form: cluster, col (1..14), value."""
    exploded = model.select("cluster", F.posexplode("center").alias("pos", "value"))
    return exploded.select("cluster", (F.col("pos") + 1).cast("int").alias("col"), F.col("value").cast("double"))


def assign(vectors: DataFrame, centers: Centers, keep: tuple[str, ...] = ("mac",), with_distance: bool = False) -> DataFrame:
    """Nearest centre of every vector (squared Euclidean, ties to the lower cluster)."""
    d = squared_distances(F.col("features"), centers)
    out = vectors.select(*keep, "features", d.alias("__d"))
    cols = [*keep, nearest_cluster(F.col("__d")).alias("cluster")]
    if with_distance:
        cols.append(F.array_min("__d").alias("distance"))
    return out.select(*cols)


def cost(vectors: DataFrame, centers: Centers) -> DataFrame:
    """One row: sum of squared distances to the nearest centre, and the number of vectors."""
    nearest = F.array_min(squared_distances(F.col("features"), centers))
    return vectors.agg(F.coalesce(F.sum(nearest), F.lit(0.0)).alias("cost"), F.count(F.lit(1)).alias("vectors"))


def device_cluster_counts(assigned: DataFrame) -> DataFrame:
    """Vectors per (mac, cluster)."""
    return assigned.groupBy("mac", "cluster").agg(F.count(F.lit(1)).alias("count"))


def device_main_cluster(assigned: DataFrame) -> DataFrame:
    """Per mac, the cluster holding most of its vectors (ties to the lower cluster) and that share.

    Two small aggregates, both combined map-side, so a device with a large
    share of all reports does not overload one task.
    """
    per_cluster = device_cluster_counts(assigned)
    best = per_cluster.groupBy("mac").agg(
        F.max(F.struct(F.col("count"), (-F.col("cluster")).alias("neg"))).alias("best"),
        F.sum("count").alias("total"),
    )
    return best.select(
        "mac", (-F.col("best.neg")).cast("int").alias("cluster"),
        (F.col("best.count") / F.col("total")).cast("double").alias("share"),
    )


def cluster_attribute_profile(assigned: DataFrame, columns: tuple[str, ...] = S.CATEGORY_FIELDS) -> DataFrame:
    """How over-represented each attribute value is among a cluster's reports.

    `assigned` holds cluster and the attribute columns, one row per report;
    NULL values are left out of a column's shares. lift is the value's share in
    the cluster over its share in all clusters. The windows run over the
    counts, a row per cluster and value, not over the reports.
    """
    counts = attribute_pairs(assigned, columns, keep=("cluster",)).groupBy("cluster", "columnName", "value").agg(
        F.count(F.lit(1)).alias("count"))

    def total(*keys: str) -> Column:
        return F.sum("count").over(Window.partitionBy("columnName", *keys))

    shares = counts.select("cluster", "columnName", "value", "count",
                           (F.col("count") / total("cluster")).alias("cluster_share"),
                           (total("value") / total()).alias("overall_share"))
    return shares.withColumn("lift", F.col("cluster_share") / F.col("overall_share"))


def cumulative_cluster_counts(counts: DataFrame) -> DataFrame:
    """Running totals per (mac, cluster) over stored per-batch counts; identical rows each count."""
    return counts.groupBy("mac", "cluster").agg(F.sum("count").cast("long").alias("count"))


def fit(vectors: DataFrame, k: int, max_iter: int = 20, seed: int = 1) -> Centers:
    """Euclidean k-means (k-means|| start) on the vectors; centres in lexicographic order.

    Training runs on the executors in Spark ML; only the k centres come back.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    if k < 2:
        raise ValueError("k must be at least 2")
    data = vectors.select(array_to_vector("features").alias("v"))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="v").fit(data)
    return sorted([[float(x) for x in c] for c in model.clusterCenters()])


def fit_frame(vectors: DataFrame, k: int, max_iter: int = 20, seed: int = 1) -> DataFrame:
    """The fitted model as rows: cluster 1..k, center."""
    return centers_frame(vectors.sparkSession, fit(vectors, k, max_iter, seed))


def cost_by_k(vectors: DataFrame, ks: Sequence[int] = tuple(range(2, 11)), max_iter: int = 20, seed: int = 1) -> DataFrame:
    """Fit one model per k and score all of them in a single pass over the vectors."""
    vectors = vectors.select("features").persist()
    try:
        models = {k: fit(vectors, k, max_iter, seed) for k in ks}
        row = vectors.agg(*[
            F.coalesce(F.sum(F.array_min(squared_distances(F.col("features"), c))), F.lit(0.0)).alias(f"k{k}")
            for k, c in models.items()
        ]).first()
    finally:
        vectors.unpersist()
    spark = vectors.sparkSession
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("cost", T.DoubleType())])
    return spark.createDataFrame([(k, float(row[f"k{k}"])) for k in models], schema)
