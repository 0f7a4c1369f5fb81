"""Jobs that write stored tables: what was there stays, repeats change nothing."""

from __future__ import annotations

import glob
import uuid

import pytest

from boxpulse import schema as S
from boxpulse.operators import kmeans as K
from boxpulse.operators import parse as P
from boxpulse.plans import queries as Q
from boxpulse.plans.compaction import compact_messages
from boxpulse.plans.kmeans import kmeans_training, read_users
from boxpulse.streaming import ingest as IJ

from tests.helpers import assert_same_rows, data_dir


def test_compaction_refuses_the_table_of_an_ingest_stream(spark, tmp_path):
    targets = IJ.IngestTargets(*[str(tmp_path / n) for n in ("messages", "rejects", "failures", "metrics")])
    IJ.ingest_batch(Q.lines(spark, data_dir("sf0.001")), 0, targets)
    stored = IJ.read_messages(spark, targets).count()
    with pytest.raises(ValueError, match="compact_ingest_table"):
        compact_messages(spark, targets.messages)
    assert IJ.read_messages(spark, targets).count() == stored


def test_named_table_is_created_then_appended_to(spark):
    folder, name = data_dir("sf0.001"), f"messages_{uuid.uuid4().hex}"
    parsed = P.parse_messages(Q.lines(spark, folder)).drop("record_id").collect()
    assert_same_rows(Q.named_table_append(spark, folder, name).collect(), parsed)
    assert_same_rows(Q.named_table_append(spark, folder, name).collect(), parsed + parsed)


def test_message_append_keeps_stored_rows_and_returns_only_new_ones(spark, tmp_path):
    folder, table = data_dir("sf0.001"), str(tmp_path / "messages")
    first = Q.message_append(spark, folder, table).collect()
    assert first
    assert_same_rows(Q.message_append(spark, folder, table).collect(), first)
    assert spark.read.parquet(table).count() == 2 * len(first)


def test_kmeans_training_stores_counts_that_agree_with_its_centres(spark, tmp_path):
    flat = Q.messages(spark, data_dir("sf0.001"))
    result = kmeans_training(spark, flat, str(tmp_path), k=3)
    rows = spark.read.parquet(result.centers_table).collect()
    assert len(rows) == 3 * len(S.FEATURES)
    cells = {(r["cluster"], r["col"]): r["value"] for r in rows}
    centers = [[cells[c, i + 1] for i in range(len(S.FEATURES))] for c in (1, 2, 3)]
    expected = K.device_cluster_counts(K.assign(K.feature_vectors(flat), centers))
    assert_same_rows(read_users(spark, result).collect(), expected.collect())
