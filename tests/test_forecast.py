"""Failure forecast: learns from the past only and ranks failing devices first."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxpulse.operators.forecast import failure_forecast
from boxpulse.plans import queries as Q

from tests.helpers import data_dir, flat_frame

CUT = dt.datetime(2026, 10, 8, tzinfo=dt.timezone.utc)


def report(mac, day, underruns=0, lost=0):
    return {"mac": mac, "serverDate": CUT + dt.timedelta(days=day), "bufUnderruns": underruns, "lost": lost}


def risks(df):
    return {r["mac"]: r["risk"] for r in df.collect()}


def test_devices_in_trouble_rank_above_quiet_ones_whatever_follows_the_cut(spark):
    past = [report(f"bad{i}", -d, underruns=d % 2, lost=50) for i in range(8) for d in range(1, 7)]
    past += [report(f"good{i}", -d) for i in range(8) for d in range(1, 7)]
    # made up for the test: a device that loses packets but has not failed yet
    past += [report("shaky", -d, lost=50) for d in range(1, 7)]
    got = risks(failure_forecast(flat_frame(spark, past), CUT))
    assert all(0 <= r <= 1 for r in got.values()) and len(got) == 17
    worst_quiet = max(r for m, r in got.items() if m.startswith("good"))
    assert min(r for m, r in got.items() if m.startswith("bad")) > worst_quiet and got["shaky"] > worst_quiet
    later = [report("good1", 1, underruns=9), report("new", 0, underruns=1), report(None, -1, underruns=1)]
    assert risks(failure_forecast(flat_frame(spark, past + later), CUT)) == pytest.approx(got, abs=0.05)
    assert risks(failure_forecast(flat_frame(spark, past + later[:2]), CUT)) == pytest.approx(got)


def test_without_failures_to_learn_from_risk_is_the_failure_share(spark):
    quiet = [report("a", -1), {"mac": "b", "serverDate": CUT - dt.timedelta(days=5)}, {"mac": "c"}]
    assert risks(failure_forecast(flat_frame(spark, quiet), CUT)) == {"a": 0.0, "b": 0.0}
    assert risks(failure_forecast(flat_frame(spark, []), CUT)) == {}


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_failing_devices_rank_first_in_the_week_to_come(spark, folder):
    """The chance that a device failing after the cut has the higher risk, ties counted half."""
    flat = Q.messages(spark, data_dir(folder))
    share = F.avg((F.coalesce("bufUnderruns", F.lit(0)) > 0).cast("double"))
    past = flat.where((F.col("serverDate") < F.lit(CUT)) & F.col("mac").isNotNull()).groupBy("mac").agg(share.alias("share"))
    week = flat.where((F.col("serverDate") >= F.lit(CUT)) & (F.col("serverDate") < F.lit(CUT + dt.timedelta(days=7)))).groupBy("mac").agg(
        F.max(F.coalesce("bufUnderruns", F.lit(0)) > 0).alias("failed"))
    rows = failure_forecast(flat, CUT).join(past, "mac").join(week, "mac").toPandas()

    def ranked(column):
        places, failed = rows[column].rank(), rows["failed"]
        return (places[failed].sum() - failed.sum() * (failed.sum() + 1) / 2) / (failed.sum() * (~failed).sum())

    assert ranked("risk") >= 0.8 and ranked("risk") > ranked("share")
