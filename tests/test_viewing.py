"""Viewing sessions and failure combinations by hand."""

from __future__ import annotations

import datetime as dt

from boxpulse.operators import viewing as V

from tests.helpers import flat_frame

START = dt.datetime(2026, 10, 1, 9, 50, tzinfo=dt.timezone.utc)


def report(minute, channel, underruns=0, mac="a"):
    return {"mac": mac, "mesDate": None if minute is None else START + dt.timedelta(minutes=minute), "channelId": channel, "bufUnderruns": underruns}


def test_sessions_end_at_pauses_other_channels_and_stops(spark):
    rows = [report(0, 1), report(5, 1, 3), report(35, 1), report(66, 1),            # over an hour's end; then 31 minutes' pause
            report(67, 2), report(68, 1), report(69, -1), report(70, 1, None),      # another channel; not playing
            report(80, 1), report(80, None), report(80, 0),                         # at one time: not playing, channel 0, channel 1
            report(0, 5, mac="A"), report(None, 5), report(1, 5, mac=None)]
    got = V.viewing_sessions(flat_frame(spark, rows)).collect()
    minutes = lambda t: int((t.replace(tzinfo=t.tzinfo or dt.timezone.utc) - START).total_seconds() // 60)
    assert sorted((r["mac"], minutes(r["started"]), minutes(r["ended"]), r["channelId"], r["reports"], r["failures"]) for r in got) == [
        ("A", 0, 0, 5, 1, 0), ("a", 0, 35, 1, 3, 1), ("a", 66, 66, 1, 1, 0), ("a", 67, 67, 2, 1, 0), ("a", 68, 68, 1, 1, 0),
        ("a", 70, 70, 1, 1, 0), ("a", 80, 80, 0, 1, 0), ("a", 80, 80, 1, 1, 0)]


def test_combinations_without_failures_have_no_lift(spark):
    rows = [{"msgType": "x", "plc": "p"}, {"msgType": "x"}]
    got = V.failure_combinations(flat_frame(spark, rows), ("msgType", "plc")).collect()
    assert sorted((r["msgType"] or "", r["plc"] or "", r["reports"], r["share"], r["lift"]) for r in got) == [
        ("", "p", 1, 0.0, None), ("x", "", 2, 0.0, None), ("x", "p", 1, 0.0, None)]
    assert V.failure_combinations(flat_frame(spark, [])).isEmpty()
