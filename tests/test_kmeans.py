"""K-means: assignment, cost, fitting laws, and the forgetting update rule."""

from __future__ import annotations

import numpy as np
import pytest

from boxpulse.operators import kmeans as K
from boxpulse.operators import stream_update as U


def vectors(spark, points, macs=None):
    macs = macs or [f"m{i}" for i in range(len(points))]
    return spark.createDataFrame([(m, [float(x) for x in p]) for m, p in zip(macs, points)], "mac string, features array<double>")


def one_d(spark, xs):
    return vectors(spark, [[x] for x in xs])


def test_fit_and_cost_on_separated_points(spark):
    vs = one_d(spark, [0, 2, 10, 12])
    centers = K.fit(vs, 2, 20, seed=3)
    assert centers == [[1.0], [11.0]]
    assert K.cost(vs, centers).first()["cost"] == pytest.approx(4.0)
    costs = {r["k"]: r["cost"] for r in K.cost_by_k(vs, (2, 3)).collect()}
    assert costs[2] == pytest.approx(4.0) and 0 <= costs[3] <= 4.0


def test_fit_laws_on_clustered_data(spark):
    rng = np.random.default_rng(5)
    pts = np.concatenate([rng.normal(c, 0.5, size=(200, 3)) for c in (0.0, 10.0, 20.0)])
    vs = vectors(spark, pts.tolist())
    centers = K.fit(vs, 3, 50, seed=1)
    assert centers == sorted(centers)
    lo, hi = pts.min(axis=0), pts.max(axis=0)
    for c in centers:
        assert np.all(np.array(c) >= lo) and np.all(np.array(c) <= hi)
    assigned = np.argmin(((pts[:, None, :] - np.array(centers)[None]) ** 2).sum(axis=2), axis=1)
    for i, c in enumerate(centers):
        np.testing.assert_allclose(pts[assigned == i].mean(axis=0), c, rtol=1e-6, atol=1e-6)


def test_assign_ties_go_to_lower_cluster(spark):
    vs = one_d(spark, [5.0, 0.0, 10.0])
    got = [r["cluster"] for r in K.assign(vs, [[0.0], [10.0]]).orderBy("mac").collect()]
    assert got == [1, 1, 2]


def test_device_main_cluster_share_and_ties(spark):
    vs = vectors(spark, [[0.0], [0.0], [10.0], [10.0], [10.0], [0.0]], ["a", "a", "a", "b", "b", "c"])
    assigned = K.assign(vs, [[0.0], [10.0]])
    got = {r["mac"]: (r["cluster"], r["share"]) for r in K.device_main_cluster(assigned).collect()}
    assert got == {"a": (1, 2 / 3), "b": (2, 1.0), "c": (1, 1.0)}
    tie = K.assign(vectors(spark, [[0.0], [10.0]], ["t", "t"]), [[0.0], [10.0]])
    assert K.device_main_cluster(tie).first()["cluster"] == 1


def test_newest_complete_model_skips_partial_versions(spark):
    rows = [(b, c, [float(b)], 1.0) for b in (1, 2) for c in (1, 2, 3)] + [(3, 1, [3.0], 1.0), (3, 2, [3.0], 1.0)]
    model_state = spark.createDataFrame(rows, "batch_id bigint, cluster int, center array<double>, weight double")
    got = K.newest_complete_model(model_state, 3).collect()
    assert {r["batch_id"] for r in got} == {2} and len(got) == 3


def test_centers_long_form(spark):
    model = K.centers_frame(spark, [[1.0, 2.0], [3.0, 4.0]])
    got = sorted(tuple(r) for r in K.centers_long(model).collect())
    assert got == [(1, 1, 1.0), (1, 2, 2.0), (2, 1, 3.0), (2, 2, 4.0)]


def test_sentinel_to_zero_only_touches_minus_one(spark):
    vs = vectors(spark, [[-1.0, -2.0, 0.5, -1.0]])
    assert K.sentinel_to_zero(vs).first()["features"] == [0.0, -2.0, 0.5, 0.0]


def test_forgetting_update_sequence(spark):
    centers, weights = [[0.0], [10.0]], [0.0, 0.0]
    centers, weights, n = U.update(one_d(spark, [1, 3, 9]), centers, weights, 0.8)
    assert n == 3 and centers == [[2.0], [9.0]] and weights == [2.0, 1.0]
    centers, weights, _ = U.update(one_d(spark, [4, 12]), centers, weights, 0.8)
    assert centers[0][0] == pytest.approx(36 / 13) and centers[1][0] == pytest.approx(32 / 3)
    assert weights == pytest.approx([2.6, 1.8])
    same = U.update(one_d(spark, []), centers, weights, 0.8)
    assert same[0] == centers and same[1] == weights and same[2] == 0


def test_forgetting_update_splits_a_dying_cluster(spark):
    centers, weights, _ = U.update(one_d(spark, [1, 3]), [[0.0], [-10.0]], [0.0, 0.0], 0.8)
    assert weights == [1.0, 1.0]
    assert centers == [[2.0 + 2e-14], [2.0 - 2e-14]]


def test_forgetting_update_agrees_with_mllib(spark):
    from pyspark.mllib.clustering import StreamingKMeansModel
    from pyspark.mllib.linalg import Vectors

    rng = np.random.default_rng(11)
    pts = rng.normal(0, 5, size=(300, 4))
    centers = rng.normal(0, 5, size=(3, 4)).tolist()
    weights = [5.0, 1.0, 3.0]
    ours_c, ours_w, _ = U.update(vectors(spark, pts.tolist()), centers, list(weights), 0.8)
    model = StreamingKMeansModel([Vectors.dense(c) for c in centers], list(weights))
    model = model.update(spark.sparkContext.parallelize([Vectors.dense(p) for p in pts]), 0.8, "batches")
    np.testing.assert_allclose(np.array(ours_c), np.array([np.asarray(c) for c in model.centers]), rtol=1e-9)
    np.testing.assert_allclose(ours_w, list(model.clusterWeights), rtol=1e-12)


def test_feature_vectors_leave_out_incomplete_rows(spark):
    from boxpulse import schema as S

    from tests.helpers import flat_frame

    full = {n: 1 for n in S.FEATURES}
    flat = flat_frame(spark, [{**full, "mac": "a"}, {**full, "mac": None}, {**full, "mac": "b", "dvbLevel": None}])
    rows = K.feature_vectors(flat).collect()
    assert [r["mac"] for r in rows] == ["a"] and rows[0]["features"] == [1.0] * 14
    assert K.feature_vectors(flat).schema["features"].dataType.simpleString() == "array<double>"
