"""Delivery-path queries on small hand-built record sets."""

from __future__ import annotations

import datetime as dt

from boxpulse import schema as S
from boxpulse.operators import delivery as D

from tests.test_parse import GOOD, with_token


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2026, 10, day, hour, tzinfo=dt.timezone.utc)


def records(spark, rows):
    """(record_id, value, received_at) triples as stream records; the line texts are made up for the test."""
    return spark.createDataFrame([(rid, "stb-telemetry", 0, None, v, ts) for rid, v, ts in rows], S.LINE_SCHEMA)


def test_redelivery_stats_counts_copies_and_retries_per_day(spark):
    lines = records(spark, [
        (1, "line a", at(1)),
        (1, "line a", at(1)),        # consumer re-read: same record, counts once
        (2, "line b", at(1, 5)),
        (3, "line a", at(1, 6)),     # producer retry on the same day
        (4, "line a", at(2)),        # a second retry, next day
        (5, None, at(2)),
        (6, None, at(2)),            # NULL lines are never retries of each other
        (7, "", at(2)),
        (8, "", at(2, 1)),           # nor are empty ones
        (9, "line b", at(3)),        # retry of record 2
        (9, "line b", at(3)),
        (9, "line b", at(3)),
    ])
    got = {r["day"]: (r["rows"], r["records"], r["redelivered"], r["retried"]) for r in D.redelivery_stats(lines).collect()}
    assert got == {
        dt.date(2026, 10, 1): (4, 3, 1, 1),
        dt.date(2026, 10, 2): (5, 5, 0, 1),
        dt.date(2026, 10, 3): (3, 1, 2, 1),
    }


def report_at(device_time: dt.datetime) -> str:
    """The made-up test report line with its device time (tokens 3 and 4) set."""
    line = with_token(GOOD, 3, device_time.strftime("%d/%m/%Y"))
    return with_token(line, 4, device_time.strftime("%H:%M:%S.") + f"{device_time.microsecond // 1000:03d}")


def test_late_reports_per_receive_day(spark):
    lines = records(spark, [
        (1, report_at(at(1, 10)), at(1, 10) + dt.timedelta(minutes=30)),   # half an hour: on time
        (2, report_at(at(1, 8)), at(1, 10)),                               # two hours: late
        (2, report_at(at(1, 8)), at(1, 10)),                               # re-read copy counts once
        (4, report_at(at(1, 12)), at(1, 11)),                              # dated after receipt: not late
        (6, report_at(at(1, 5)), at(1, 6)),                                # exactly one hour: not late
        (5, "oops", at(1, 9)),                                             # malformed: not a report
        (3, report_at(at(2) - dt.timedelta(days=3)), at(2)),               # three days late
    ])
    got = {r["day"]: (r["reports"], r["late"], r["share"], r["max_delay_hours"]) for r in D.late_reports(lines).collect()}
    assert got == {dt.date(2026, 10, 1): (4, 1, 0.25, 2.0), dt.date(2026, 10, 2): (1, 1, 1.0, 72.0)}
