"""Profile queries on small frames with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from boxpulse.operators import profile as R

from tests.helpers import flat_frame


def by_metric(df):
    return {r["metric"]: r for r in df.collect()}


def test_valid_summary_skips_markers(spark):
    flat = flat_frame(spark, [{"lost": v} for v in (-1, 0, 2, 4)])
    row = by_metric(R.describe_valid_metrics(flat))["lost"]
    assert (row["count"], row["mean"], row["stddev"], row["min"], row["max"]) == (3, 2.0, 2.0, 0.0, 4.0)


def test_aud_data_errors_known_only_with_audio_frames(spark):
    flat = flat_frame(spark, [{"audFrames": 0, "audDataErrors": 9}, {"audFrames": 5, "audDataErrors": 0}])
    row = by_metric(R.describe_valid_metrics(flat))["audDataErrors"]
    assert (row["count"], row["mean"], row["stddev"]) == (1, 0.0, None)


def test_metric_with_no_known_value_keeps_its_row(spark):
    flat = flat_frame(spark, [{"casType": v} for v in (-1, 0, 0)])
    rows = by_metric(R.describe_valid_metrics(flat))
    assert len(rows) == 20
    cas = rows["casType"]
    assert cas["count"] == 0 and cas["mean"] is None and cas["stddev"] is None and cas["max"] is None


def test_describe_counts_markers_as_values(spark):
    flat = flat_frame(spark, [{"dvbLevel": v} for v in (-1, -1, 5)])
    unfiltered = by_metric(R.describe_metrics(flat))["dvbLevel"]
    filtered = by_metric(R.describe_valid_metrics(flat))["dvbLevel"]
    assert unfiltered["count"] == 3 and unfiltered["min"] == -1.0
    assert filtered["count"] == 1 and filtered["min"] == 5.0
    assert len(by_metric(R.describe_metrics(flat))) == 15


def test_player_url_counts_skip_marker_and_null(spark):
    flat = flat_frame(spark, [{"playerUrl": u} for u in ("a", "a", "b", "X", None)])
    got = sorted(tuple(r) for r in R.player_url_counts(flat).collect())
    assert got == [("a", 2, 3), ("b", 1, 3)]


def test_account_counts_skip_both_placeholders(spark):
    flat = flat_frame(spark, [{"serviceAccountNumber": u} for u in ("A1", "-1", "N/A", "A1", "n/a", None)])
    got = sorted(tuple(r) for r in R.account_counts(flat).collect())
    assert got == [("A1", 2, 3), ("n/a", 1, 3)]


def test_category_counts_keep_case_and_null(spark):
    flat = flat_frame(spark, [{"streamType": s} for s in ("live", "Live", "live", None)])
    got = {(r["value"], r["count"]) for r in R.category_counts(flat).collect() if r["columnName"] == "streamType"}
    assert got == {("live", 2), ("Live", 1), (None, 1)}


def test_top_devices_break_ties_by_mac(spark):
    macs = ["b"] * 3 + ["a"] * 3 + ["c"] * 5 + [None] * 9 + [f"m{i:02d}" for i in range(12)]
    flat = flat_frame(spark, [{"mac": m} for m in macs])
    rows = R.top_devices(flat).collect()
    assert [(r["rank"], r["mac"], r["messages"]) for r in rows[:3]] == [(1, "c", 5), (2, "a", 3), (3, "b", 3)]
    assert [r["mac"] for r in rows[3:]] == [f"m{i:02d}" for i in range(7)]
    assert R.top_device_messages(flat).count() == 5 + 3 + 3 + 7


def test_failure_rate_and_unknown_rates(spark):
    flat = flat_frame(spark, [{"mac": "a", "bufUnderruns": 1}, {"mac": "a", "bufUnderruns": 0},
                              {"mac": "a", "bufUnderruns": None}, {"mac": "b", "bufUnderruns": 2}])
    got = {r["mac"]: (r["messages"], r["failures"], r["share"]) for r in R.failure_rate_by_device(flat).collect()}
    assert got == {"a": (3, 1, 1 / 3), "b": (1, 1, 1.0)}
    rates = by_metric(R.unknown_marker_rates(flat))
    assert rates["lost"]["unknown"] == 4 and rates["lost"]["share"] == 1.0


def test_quantiles_are_known_values_near_their_rank(spark):
    values = list(range(-5, 1000))
    flat = flat_frame(spark, [{"lost": v} for v in values])
    row = by_metric(R.approx_metric_quantiles(flat))["lost"]
    known = sorted(v for v in values if v >= 0)
    n = len(known)
    for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        rank = known.index(int(row[col]))
        assert abs(rank - q * n) <= 0.01 * n + 1
    assert by_metric(R.approx_metric_quantiles(flat))["casType"]["p50"] is None


def test_approx_device_count_per_utc_day(spark):
    import datetime as dt

    rows = [{"mac": f"m{i}", "serverDate": dt.datetime(2026, 10, 1, 23, 59)} for i in range(300)]
    rows += [{"mac": "m1", "serverDate": dt.datetime(2026, 10, 2, 0, 1)}, {"mac": None, "serverDate": dt.datetime(2026, 10, 2, 1)}]
    got = {r["day"]: r["devices"] for r in R.approx_device_count(flat_frame(spark, rows)).collect()}
    assert math.isclose(got[dt.date(2026, 10, 1)], 300, rel_tol=0.05)
    assert got[dt.date(2026, 10, 2)] == 1


def test_limit_messages_returns_exactly_n(spark):
    flat = flat_frame(spark, [{"counter": i} for i in range(80)])
    assert R.limit_messages(flat, 50).count() == 50
    assert R.limit_messages(flat, 500).count() == 80


def test_statistics_report_sections(spark):
    flat = flat_frame(spark, [{"playerUrl": u, "lost": 1, "msgType": "A"} for u in ("a", "a", "X")])
    rows = R.statistics_report(flat).collect()
    sections = {r["section"] for r in rows}
    assert sections == {"describe", "describe_valid", "category", "player_url"}
    assert len([r for r in rows if r["section"] == "describe"]) == 15 * 5
    assert len([r for r in rows if r["section"] == "describe_valid"]) == 20 * 5
    urls = {(r["item"], r["value"]) for r in rows if r["section"] == "player_url"}
    assert urls == {("a", 2.0), (None, 2.0)}


@pytest.mark.parametrize("field, kept", [("playerUrl", 2), ("serviceAccountNumber", 1)])
def test_exclude_placeholders(spark, field, kept):
    values = {"playerUrl": ["u", "X", None, " X"], "serviceAccountNumber": ["-1", "N/A", None, "S1"]}[field]
    flat = flat_frame(spark, [{field: v} for v in values])
    assert R.exclude_placeholders(flat, field).count() == kept


def test_device_failure_trend_follows_each_device_day_by_day(spark):
    def at(day, hour=0):
        return dt.datetime(2026, 10, day, hour, tzinfo=dt.timezone.utc)

    flat = flat_frame(spark, [
        {"mac": "a", "serverDate": at(1), "bufUnderruns": 0},
        {"mac": "a", "serverDate": at(1, 23), "bufUnderruns": 3},
        {"mac": "a", "serverDate": at(4), "bufUnderruns": 1},       # next reporting day, two days later
        {"mac": "a", "serverDate": at(4), "bufUnderruns": 1},       # repeated row counts twice
        {"mac": "a", "serverDate": at(4), "bufUnderruns": None},
        {"mac": "A", "serverDate": at(1), "bufUnderruns": 1},       # another device: case matters
        {"mac": None, "serverDate": at(1), "bufUnderruns": 1},
        {"mac": "a", "serverDate": None, "bufUnderruns": 1},
    ])
    got = {(r["mac"], r["day"]): (r["messages"], r["failures"], r["share"], r["previous_share"], r["change"])
           for r in R.device_failure_trend(flat).collect()}
    assert got[("a", dt.date(2026, 10, 1))] == (2, 1, 0.5, None, None)
    a4 = got[("a", dt.date(2026, 10, 4))]
    assert a4[:4] == (3, 2, 2 / 3, 0.5) and math.isclose(a4[4], 2 / 3 - 0.5)
    assert got[("A", dt.date(2026, 10, 1))] == (1, 1, 1.0, None, None)
    assert len(got) == 3
