"""Streaming jobs: restart from the checkpoint loses nothing and adds nothing; replays are harmless."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxpulse import schema as S
from boxpulse.operators import kmeans as K
from boxpulse.operators import parse as P
from boxpulse.streaming import failures as FJ
from boxpulse.streaming import ingest as IJ
from boxpulse.streaming import kmeans as SK
from boxpulse.streaming import membership as SM
from boxpulse.streaming import silence as SL
from boxpulse.streaming import state
from boxpulse.streaming import windows as SW
from boxpulse.streaming.sources import record_stream

from tests.helpers import assert_same_rows, data_dir

FIRST_DAY = 20727  # 2026-10-01 as days since 1970-01-01


@pytest.fixture(scope="module")
def day_files(spark, tmp_path_factory):
    """telemetry_lines of the smallest tables as one file per receive day, oldest first."""
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/telemetry_lines.parquet")
    root = str(tmp_path_factory.mktemp("days"))
    staged = lines.withColumn("day", (F.floor(F.unix_seconds("received_at") / 86400) - FIRST_DAY).cast("int"))
    staged.repartition("day").write.partitionBy("day").parquet(f"{root}/all")
    files = []
    for d in sorted(int(p.rsplit("=", 1)[1]) for p in glob.glob(f"{root}/all/day=*")):
        for f in glob.glob(f"{root}/all/day={d}/*.parquet"):
            files.append((d, f))
    return lines, files


def feed(files, folder, upto):
    """Copy the first `upto` day files into a landing folder, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    for i, (d, f) in enumerate(files[:upto]):
        target = f"{folder}/day{d:03d}.parquet"
        if not os.path.exists(target):
            shutil.copy(f, target)
            os.utime(target, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


def targets_in(root):
    return IJ.IngestTargets(messages=f"{root}/messages", rejects=f"{root}/rejects", failures=f"{root}/failures", metrics=f"{root}/metrics")


def test_ingest_restart_gives_the_same_final_rows(spark, day_files, tmp_path):
    lines, files = day_files
    landing, ckpt, targets = str(tmp_path / "in"), str(tmp_path / "ckpt"), targets_in(str(tmp_path / "out"))
    half = len(files) // 2
    feed(files, landing, half)
    drain(IJ.start_ingest(record_stream(spark, landing, max_files_per_trigger=1), targets, ckpt, trigger={"availableNow": True}))
    feed(files, landing, len(files))
    drain(IJ.start_ingest(record_stream(spark, landing, max_files_per_trigger=1), targets, ckpt, trigger={"availableNow": True}))
    stored = IJ.read_messages(spark, targets)
    assert_same_rows(stored.collect(), P.parse_messages(lines).collect())
    rejects = spark.read.parquet(targets.rejects).select("record_id", "value", "reason")
    assert_same_rows(rejects.collect(), P.rejected_lines(lines).collect())
    feed_rows = spark.read.parquet(targets.failures).select("record_id", "value")
    assert_same_rows(feed_rows.collect(), P.failure_lines(lines).collect())
    metrics = IJ.read_metrics(spark, targets).collect()
    totals = P.row_counts(lines).first()
    assert sum(r["received"] for r in metrics) == totals["received"]
    assert sum(r["stored"] for r in metrics) == totals["parsed"]
    assert sum(r["failures"] for r in metrics) == totals["failures"]


def test_replayed_batch_rewrites_only_itself(spark, day_files, tmp_path):
    lines, _ = day_files
    targets = targets_in(str(tmp_path / "out"))
    batch = P.records(lines, tuple(S.LINE_SCHEMA.fieldNames()))
    IJ.ingest_batch(batch, 0, targets)
    first = IJ.read_messages(spark, targets).count()
    IJ.ingest_batch(batch, 0, targets)
    assert IJ.read_messages(spark, targets).count() == first == P.parse_messages(lines).count()
    assert IJ.ingest_batch(batch.limit(0), 1, targets) is None
    assert IJ.read_metrics(spark, targets).count() == 1


def test_repeated_folder_load_adds_nothing(spark, day_files, tmp_path):
    lines, files = day_files
    landing, ckpt, targets = str(tmp_path / "in"), str(tmp_path / "ckpt"), targets_in(str(tmp_path / "out"))
    feed(files, landing, len(files))
    IJ.load_folder(spark, landing, targets, ckpt)
    IJ.load_folder(spark, landing, targets, ckpt)
    assert IJ.read_messages(spark, targets).count() == P.parse_messages(lines).count()


def test_failure_device_totals_survive_a_restart(spark, day_files, tmp_path):
    lines, files = day_files
    landing, ckpt, totals = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "totals")
    feed(files, landing, 3)
    drain(FJ.start_failure_device_counts(record_stream(spark, landing, max_files_per_trigger=1), totals, ckpt, trigger={"availableNow": True}))
    feed(files, landing, len(files))
    drain(FJ.start_failure_device_counts(record_stream(spark, landing, max_files_per_trigger=1), totals, ckpt, trigger={"availableNow": True}))
    got = {r["mac"]: (r["failures"], r["last_received"]) for r in FJ.read_failure_totals(spark, totals).collect()}
    expected = (P.failure_messages(P.records(lines, ("record_id", "value", "received_at")), keep=("record_id", "received_at"))
                .groupBy("mac").agg(F.count(F.lit(1)).alias("n"), F.max("received_at").alias("t")).collect())
    assert got == {r["mac"]: (r["n"], r["t"]) for r in expected}


def test_failure_sink_publishes_every_failure_once(spark, day_files, tmp_path):
    lines, files = day_files
    landing, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    feed, counts = str(tmp_path / "feed"), str(tmp_path / "counts")
    _feed_all(files, landing)
    drain(FJ.start_failure_sink(record_stream(spark, landing, max_files_per_trigger=2), feed, counts, ckpt, trigger={"availableNow": True}))
    published = spark.read.parquet(feed).select("record_id", "value")
    assert_same_rows(published.collect(), P.failure_lines(lines).collect())
    assert spark.read.parquet(counts).agg(F.sum("published")).first()[0] == published.count()


def _feed_all(files, landing):
    feed(files, landing, len(files))


def _model_table(spark, root):
    rows = [(0, c, [float(c * 1000 + i) for i in range(14)], 1.0) for c in range(1, 6)]
    spark.createDataFrame(rows, S.MODEL_SCHEMA).write.partitionBy("batch_id").parquet(root)


def test_stream_kmeans_restart_matches_one_run(spark, day_files, tmp_path):
    _, files = day_files
    results = []
    for split_at in (None, 3):
        root = tmp_path / f"run{split_at}"
        landing, ckpt = str(root / "in"), str(root / "ckpt")
        targets = SK.StreamKMeansTargets(model=str(root / "model"), counts=str(root / "counts"), centers=str(root / "centers"),
                                         totals=str(root / "totals"))
        _model_table(spark, targets.model)
        for upto in ([split_at, len(files)] if split_at else [len(files)]):
            feed(files, landing, upto)
            drain(SK.start_stream_kmeans(record_stream(spark, landing, max_files_per_trigger=1), targets, ckpt, k=5,
                                         trigger={"availableNow": True}))
        final = sorted(K.newest_complete_model(spark.read.schema(S.MODEL_SCHEMA).parquet(targets.model), 5).collect(),
                       key=lambda r: r["cluster"])
        counts = sorted(tuple(r) for r in spark.read.parquet(targets.counts).select("batch_id", "mac", "cluster", "count").collect())
        totals = sorted(tuple(r) for r in SK.cluster_totals(spark, targets.totals).collect())
        results.append((final, counts, totals))
    (one, one_counts, one_totals), (two, two_counts, two_totals) = results
    assert [r["batch_id"] for r in one] == [r["batch_id"] for r in two] == [len(files)] * 5
    np.testing.assert_allclose([r["center"] for r in one], [r["center"] for r in two], rtol=1e-12)
    assert one_counts == two_counts and one_totals == two_totals
    assert sum(c[3] for c in one_counts) == sum(t[2] for t in one_totals)


def test_stream_kmeans_starts_cold_from_seeded_random_centres(spark, day_files, tmp_path):
    _, files = day_files
    finals = []
    for run in ("a", "b"):
        root = tmp_path / run
        landing = str(root / "in")
        targets = SK.StreamKMeansTargets(model=str(root / "model"), counts=str(root / "counts"), centers=str(root / "centers"))
        feed(files, landing, 2)
        drain(SK.start_stream_kmeans(record_stream(spark, landing, max_files_per_trigger=1), targets, str(root / "ckpt"),
                                     k=5, trigger={"availableNow": True}, seed=7))
        model = spark.read.schema(S.MODEL_SCHEMA).parquet(targets.model)
        first = sorted(model.where("batch_id = 0").collect(), key=lambda r: r["cluster"])
        assert [r["weight"] for r in first] == [0.0] * 5
        assert [list(r["center"]) for r in first] == K.random_centers(5, 7)
        final = sorted(K.newest_complete_model(model, 5).collect(), key=lambda r: r["cluster"])
        assert [r["batch_id"] for r in final] == [2] * 5 and sum(r["weight"] for r in final) > 0
        finals.append([list(r["center"]) + [r["weight"]] for r in final])
    assert finals[0] == finals[1]


def test_stream_kmeans_cold_start_writes_above_a_cut_short_version(spark, tmp_path):
    model = str(tmp_path / "model")
    partial = [(3, c, [0.0] * 14, 1.0) for c in (1, 2)]
    spark.createDataFrame(partial, S.MODEL_SCHEMA).write.partitionBy("batch_id").parquet(model)
    assert SK.start_version(spark, model, str(tmp_path / "ckpt"), k=5) == 4
    seeded = K.newest_complete_model(spark.read.schema(S.MODEL_SCHEMA).parquet(model), 5).collect()
    assert sorted(r["cluster"] for r in seeded) == [1, 2, 3, 4, 5] and {r["batch_id"] for r in seeded} == {4}
    assert SK.start_version(spark, model, str(tmp_path / "ckpt"), k=5) == 4


def test_late_files_copies_and_second_checkpoints_store_each_record_once(spark, day_files, tmp_path):
    """The newest day first, then an older one, then a copy of the first file; all files again under another checkpoint."""
    lines, files = day_files
    targets = targets_in(str(tmp_path / "out"))
    landing, other, ckpt = str(tmp_path / "in"), str(tmp_path / "other"), str(tmp_path / "ckpt")
    order = [files[5], files[1], files[5]]
    os.makedirs(landing)
    for i, (_, f) in enumerate(order):
        shutil.copy(f, f"{landing}/{i}.parquet")
        IJ.load_folder(spark, landing, targets, ckpt)
    first = spark.read.parquet(files[1][1], files[5][1])
    assert IJ.read_messages(spark, targets).count() == P.parse_messages(first).count()
    os.makedirs(other)
    for i, (_, f) in enumerate(files):
        shutil.copy(f, f"{other}/{i}.parquet")
    IJ.load_folder(spark, other, targets, str(tmp_path / "ckpt2"), max_files_per_trigger=4)
    assert_same_rows(IJ.read_messages(spark, targets).collect(), P.parse_messages(lines).collect())
    rejects = spark.read.parquet(targets.rejects).select("record_id", "value", "reason")
    assert_same_rows(rejects.collect(), P.rejected_lines(lines).collect())
    assert sum(r["received"] for r in IJ.read_metrics(spark, targets).collect()) == P.row_counts(lines).first()["received"]


def test_records_stored_before_are_not_parsed_again(spark, day_files, tmp_path, monkeypatch):
    lines, _ = day_files
    targets, parsed, parse = targets_in(str(tmp_path / "out")), [], IJ.parse_lines

    def counting(rows, keep):
        parsed.append(rows.count())
        return parse(rows, keep)

    monkeypatch.setattr(IJ, "parse_lines", counting)
    early = lines.where("record_id % 3 = 0")
    IJ.ingest_batch(early, 0, targets)
    IJ.ingest_batch(lines, 1, targets)
    known, every = P.records(early).count(), P.records(lines).count()
    assert parsed == [known, every - known]
    assert_same_rows(IJ.read_messages(spark, targets).collect(), P.parse_messages(lines).collect())


def test_ingest_goes_on_after_compaction(spark, day_files, tmp_path):
    """Ingest, compact, restart, replay under a new checkpoint, compact again: the stored records stay exact."""
    lines, files = day_files
    targets, landing = targets_in(str(tmp_path / "out")), str(tmp_path / "in")
    for upto, checkpoint in ((6, "a"), (9, "a"), (len(files), "b")):
        feed(files, landing, upto)
        IJ.load_folder(spark, landing, targets, str(tmp_path / checkpoint), max_files_per_trigger=1)
        before = IJ.read_messages(spark, targets)
        version = IJ.compact_ingest_table(spark, targets)
        assert len(version.parts) <= 4
        so_far = P.parse_messages(spark.read.parquet(landing)).collect()
        assert_same_rows(IJ.read_messages(spark, targets).collect(), so_far)
        assert_same_rows(before.collect(), so_far)   # a reader of the version before is not disturbed
    assert_same_rows(so_far, P.parse_messages(lines).collect())


@pytest.mark.parametrize("stop_at", ["failures", "rejects", "index"])
def test_batch_that_stops_half_way_is_stored_once_on_replay(spark, day_files, tmp_path, monkeypatch, stop_at):
    lines, _ = day_files
    targets = targets_in(str(tmp_path / "out"))
    write, add = state.write_batch, IJ.VersionedTable.add

    def failing_write(df, path, *args):
        if path.endswith(stop_at):
            raise OSError("stopped")
        write(df, path, *args)

    def failing_add(table, part, *args, **kwargs):
        if stop_at == "index" and table.path.endswith("_records"):
            raise OSError("stopped")
        return add(table, part, *args, **kwargs)

    with monkeypatch.context() as patched:
        patched.setattr(state, "write_batch", failing_write)
        patched.setattr(IJ.VersionedTable, "add", failing_add)
        with pytest.raises(OSError):
            IJ.ingest_batch(lines, None, targets, "run", 7)
    IJ.compact_ingest_table(spark, targets)
    assert IJ.ingest_batch(lines, None, targets, "run", 7) == 0
    assert IJ.ingest_batch(lines, None, targets, "run", 7) is None
    assert IJ.ingest_batch(lines, None, targets, "other", 0) is None
    assert_same_rows(IJ.read_messages(spark, targets).collect(), P.parse_messages(lines).collect())
    assert_same_rows(spark.read.parquet(targets.failures).select("record_id", "value").collect(), P.failure_lines(lines).collect())


def test_published_failures_carry_their_record_id_as_header(spark):
    rows = FJ.kafka_rows(spark.createDataFrame([(12, "a line")], "record_id long, value string"))
    assert rows.columns == ["value", "headers"]   # no key
    row = rows.first()
    assert row["value"] == "a line" and [(h["key"], bytes(h["value"])) for h in row["headers"]] == [("record_id", b"12")]


def test_batches_can_be_numbered_by_their_records(spark, day_files, tmp_path):
    _, files = day_files
    landing, targets = str(tmp_path / "in"), targets_in(str(tmp_path / "out"))
    feed([files[0], files[2]], landing, 2)
    day = lambda batch: batch.agg(F.floor(F.unix_seconds(F.min("received_at")) / 86400)).first()[0] - FIRST_DAY
    drain(IJ.start_ingest(record_stream(spark, landing, max_files_per_trigger=1), targets, str(tmp_path / "ckpt"),
                          trigger={"availableNow": True}, numbering=day))
    assert sorted(r["batch_id"] for r in IJ.read_metrics(spark, targets).collect()) == [files[0][0], files[2][0]]


def test_failure_windows_survive_a_restart_and_count_devices_once(spark, day_files, tmp_path):
    lines, files = day_files
    landing, ckpt, table = str(tmp_path / "in"), str(tmp_path / "ckpt"), str(tmp_path / "windows")
    for upto in (len(files) // 2, len(files)):
        feed(files, landing, upto)
        drain(SW.start_failure_windows(record_stream(spark, landing, max_files_per_trigger=4), table, ckpt,
                                       trigger={"availableNow": True}))
    hours = P.parse_messages(lines).withColumn("hour", F.date_trunc("hour", "mesDate"))
    failing = F.when(F.col("bufUnderruns") > 0, F.col("mac"))
    expected = []
    for column in ("regionId", "streamAddr"):
        expected += hours.groupBy("hour", F.lit(column), F.col(column).cast("string")).agg(
            F.count(F.lit(1)), F.count(failing), F.count_distinct("mac"), F.count_distinct(failing)).collect()
    assert_same_rows(SW.read_failure_windows(spark, table).collect(), expected)


def test_stream_memberships_add_each_key_once_after_a_stop_between_writes(spark, day_files, tmp_path):
    lines, _ = day_files
    keys = SM.reported_keys(lines)
    targets = SM.MembershipTargets(*[str(tmp_path / n) for n in ("devices", "attributes", "added")])
    SM.extend_from_keys(keys, 0, targets, "run", seed=5)
    whole = SM.read_added(spark, targets).collect()
    devices = targets.device_table(spark).read().collect()
    assert devices and len(whole) == len(devices) + targets.attribute_table(spark).read().count()
    # the job stopped after it logged the batch and appended only the devices
    stopped = SM.MembershipTargets(targets.devices, str(tmp_path / "lacking"), targets.added)
    SM.extend_from_keys(keys, 0, stopped, "run", seed=5)
    assert_same_rows(stopped.attribute_table(spark).read().collect(), targets.attribute_table(spark).read().collect())
    assert_same_rows(targets.device_table(spark).read().collect(), devices)
    SM.extend_from_keys(keys, 1, targets, "run", seed=5)
    assert_same_rows(SM.read_added(spark, targets).collect(), whole)


def test_silences_do_not_depend_on_order_restarts_or_copies(spark, day_files, tmp_path):
    lines, files = day_files
    limit = dt.timedelta(hours=30)
    landing, table, ckpt = str(tmp_path / "in"), str(tmp_path / "heard"), str(tmp_path / "ckpt")
    os.makedirs(landing)
    for half in (files[1::2] + files[:1], files[::2]):   # odd days first, one day twice
        for _, f in half:
            shutil.copy(f, f"{landing}/{len(os.listdir(landing))}.parquet")
        drain(SL.start_silence_watch(record_stream(spark, landing, max_files_per_trigger=5), table, ckpt, trigger={"availableNow": True}))
        SL.compact_silence_watch(spark, table)
    newest = lines.agg(F.max("received_at")).first()[0]
    times = {}
    for r in P.well_formed(lines, keep=("received_at",)).select("mac", "received_at").collect():
        times.setdefault(r["mac"], set()).add(r["received_at"])
    expected = []
    for mac, heard in times.items():
        heard = sorted(heard)
        expected += [(mac, a, b) for a, b in zip(heard, [*heard[1:], None]) if (b or newest) - a > limit]
    assert expected and any(b is None for _, _, b in expected)
    assert_same_rows(SL.read_silences(spark, table, limit).collect(), expected)
    with pytest.raises(ValueError, match="an hour"):
        SL.read_silences(spark, table, dt.timedelta(minutes=5))
