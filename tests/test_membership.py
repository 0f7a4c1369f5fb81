"""Soft memberships: random weights, anti joins, H and its marginals, checks and repairs."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from boxpulse import schema as S
from boxpulse.operators import membership as M
from boxpulse.plans import membership as MJ

from tests.helpers import flat_frame


def q_frame(spark, rows):
    return spark.createDataFrame([(m, c, Decimal(str(p))) for m, c, p in rows], S.DEVICE_MEMBERSHIP_SCHEMA)


def j_frame(spark, rows):
    return spark.createDataFrame([(c, n, v, Decimal(str(p))) for c, n, v, p in rows], S.ATTRIBUTE_MEMBERSHIP_SCHEMA)


def test_weights_sum_to_exactly_one_and_follow_stick_breaking(spark):
    keys = spark.range(20000).select(F.format_string("m%05d", "id").alias("mac"))
    q = M.init_memberships(keys, ["mac"], k=4, seed=7)
    assert q.schema["pvod"].dataType.simpleString() == "decimal(11,10)"
    sums = q.groupBy("mac").agg(F.sum("pvod").alias("s"), F.count(F.lit(1)).alias("n"))
    assert sums.where((F.col("s") != 1) | (F.col("n") != 4)).count() == 0
    assert q.where(F.col("pvod") < 0).count() == 0
    means = {r["cluster"]: float(r["m"]) for r in q.groupBy("cluster").agg(F.avg("pvod").alias("m")).collect()}
    for cluster, expected in {1: 0.5, 2: 0.25, 3: 0.125, 4: 0.125}.items():
        assert means[cluster] == pytest.approx(expected, abs=0.01)


def test_weights_repeat_with_the_seed_and_differ_across_seeds(spark):
    keys = spark.createDataFrame([("a",), ("b",)], "mac string")
    one = sorted(M.init_memberships(keys, ["mac"], 4, 42).collect())
    two = sorted(M.init_memberships(keys.repartition(2), ["mac"], 4, 42).collect())
    other = sorted(M.init_memberships(keys, ["mac"], 4, 43).collect())
    assert one == two and one != other


def test_k_one_gives_weight_one(spark):
    keys = spark.createDataFrame([("a",)], "mac string")
    assert [(r["cluster"], r["pvod"]) for r in M.init_memberships(keys, ["mac"], 1, 1).collect()] == [(1, Decimal("1.0000000000"))]


def test_new_devices_anti_join(spark):
    flat = flat_frame(spark, [{"mac": m} for m in ("a", "a", "b", "c", None, "A")])
    q = q_frame(spark, [("a", 1, 0.5), ("a", 2, 0.5)])
    assert sorted(r["mac"] for r in M.new_devices(flat, q).collect()) == ["A", "b", "c"]


def test_new_attribute_values(spark):
    flat = flat_frame(spark, [{"msgType": "STAT", "streamType": "live"}, {"msgType": None, "streamType": "Live"}])
    j = j_frame(spark, [(1, "streamType", "live", 1.0)])
    got = sorted(tuple(r) for r in M.new_attribute_values(flat, j).collect())
    assert got == [("msgType", "STAT"), ("streamType", "Live")]


def test_joint_and_marginal_weights(spark):
    q = q_frame(spark, [("a", 1, 0.25), ("a", 2, 0.75)])
    j = j_frame(spark, [(1, "msgType", "v", 0.4), (2, "msgType", "v", 0.6)])
    h = sorted((r["cluster"], r["pvodQJ"]) for r in M.joint_weights(q, j).collect())
    assert h == [(1, Decimal("0.1")), (2, Decimal("0.45"))]
    (row,) = M.marginal_weights(q, j).collect()
    assert row["weight"] == Decimal("0.55")


def test_joint_weights_with_empty_attribute_table(spark):
    q = q_frame(spark, [("a", 1, 0.25), ("a", 2, 0.75)])
    j = j_frame(spark, [])
    rows = M.joint_weights(q, j).collect()
    assert len(rows) == 2 and all(r["columnName"] is None and r["pvodQJ"] is None for r in rows)


def test_joint_weights_salted_path_matches_broadcast_path(spark):
    from boxpulse.functions.joins import join_small

    q = q_frame(spark, [(f"m{i}", c, 0.25) for i in range(50) for c in (1, 2, 3, 4)])
    j = j_frame(spark, [(c, "msgType", f"v{v}", 0.25) for v in range(5) for c in (1, 2, 3, 4)])
    jj = j.select("cluster", "columnName", "value", F.col("pvod").alias("jp"))
    broadcast = sorted(join_small(q, jj, ["cluster"], "left").collect())
    salted = sorted(join_small(q, jj, ["cluster"], "left", max_bytes=0, salt_buckets=7).collect())
    assert broadcast == salted and len(salted) == 50 * 4 * 5


def test_violations_and_checks(spark):
    q = q_frame(spark, [("a", 1, 0.5), ("a", 2, 0.5), ("b", 1, 0.5), ("c", 1, 1.0), ("c", 1, 1.0)])
    bad = {r["mac"]: r["checksum"] for r in M.weight_sum_violations(q).collect()}
    assert bad == {"b": Decimal("0.5"), "c": Decimal("2")}
    assert sorted(r["mac"] for r in M.valid_device_rows(q).collect()) == ["a", "a"]
    check = M.table_check(q, "q", ["mac"], k=2).first()
    assert (check["rows"], check["keys"], check["clusters"], check["bad_keys"], check["missing"], check["ok"]) == (5, 3, 2, 2, 2, False)


def test_allocated_weight_and_ordering(spark):
    flat = flat_frame(spark, [{"mac": m} for m in ("a", "b")])
    q = q_frame(spark, [("a", 2, 0.75), ("a", 1, 0.25), ("z", 1, 1.0)])
    got = {r["mac"]: r["sum_pvod"] for r in M.allocated_weight(flat, q).collect()}
    assert got == {"a": Decimal("1"), "b": None}
    ordered = [(r["pos"], r["mac"], r["cluster"]) for r in M.ordered_memberships(q, 2).collect()]
    assert ordered == [(1, "a", 1), (2, "a", 2)]


def test_device_attribute_counts(spark):
    flat = flat_frame(spark, [{"mac": "a", "msgType": "S", "streamType": "live"}, {"mac": "a", "msgType": "S", "streamType": None},
                              {"mac": None, "msgType": "S", "streamType": "live"}])
    got = sorted(tuple(r) for r in M.device_attribute_counts(flat).collect())
    assert got == [("a", "S", 2, "msgType"), ("a", "live", 1, "streamType")]


def test_weight_check_failure_writes_nothing(spark, work_dir, monkeypatch):
    table = f"{work_dir}/q_fail"
    flat = flat_frame(spark, [{"mac": "a"}])

    def broken(keys, key_cols, k, seed):
        return keys.select(*key_cols, F.lit(1).alias("cluster"), F.lit(Decimal("0.5")).cast("decimal(11,10)").alias("pvod"))

    monkeypatch.setattr(M, "init_memberships", broken)
    with pytest.raises(MJ.WeightSumError):
        MJ.extend_device_memberships(spark, flat, table, k=4, seed=1)
    assert not os.path.exists(table)


@pytest.mark.parametrize("k", [4, 70])
def test_clusters_present_counts_each_cluster_in_range_once(spark, k):
    rows = [("a", c) for c in (1, 2, 2, 4, 0, -3, None, 99)] + [("b", None), ("c", k), ("c", k + 1)]
    df = spark.createDataFrame(rows, "key string, cluster int")
    got = {r["key"]: r["present"] for r in df.groupBy("key").agg(M.clusters_present(k).alias("present")).collect()}
    assert got == {"a": 3, "b": 0, "c": 1}
