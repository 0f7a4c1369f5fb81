"""Batch k-means job: fit, assign, store device cluster counts and centres, report the cost."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxpulse.operators import kmeans as K


@dataclass
class TrainingResult:
    users_table: str
    centers_table: str
    centers: K.Centers
    cost: float
    vectors: int


def kmeans_training(spark: SparkSession, flat: DataFrame, output_folder: str, k: int, max_iter: int = 20,
                    seed: int = 1) -> TrainingResult:
    """Fit k-means on every report vector and replace the `users_<k>` and `centers_<k>` tables.

    users_<k>: (mac, cluster, count) of every vector's nearest fitted centre;
    centers_<k>: the centres in long form (cluster, col, value), k x 14 rows.
    The vectors are cached once for training, assignment and scoring.
    """
    vectors = K.feature_vectors(flat).persist()
    try:
        centers = K.fit(vectors, k, max_iter, seed)
        users = K.device_cluster_counts(K.assign(vectors, centers))
        users_table = f"{output_folder.rstrip('/')}/users_{k}"
        centers_table = f"{output_folder.rstrip('/')}/centers_{k}"
        users.write.mode("overwrite").parquet(users_table)
        K.centers_long(K.centers_frame(spark, centers)).coalesce(1).write.mode("overwrite").parquet(centers_table)
        scored = K.cost(vectors, centers).first()
    finally:
        vectors.unpersist()
    return TrainingResult(users_table, centers_table, centers, float(scored["cost"]), int(scored["vectors"]))


def read_users(spark: SparkSession, result: TrainingResult) -> DataFrame:
    return spark.read.parquet(result.users_table).select("mac", F.col("cluster").cast("int"), F.col("count").cast("long"))
