"""Forecast of playback failures per device.

A logistic regression on each device's report history. It is trained inside
the past: histories up to a few days before the cut, against the failures of
the days between. The trained model then reads the histories up to the cut.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxpulse import schema as S

# Every quality metric and feature counts; the training decides which of them tell.
METRICS = tuple(dict.fromkeys(S.QUALITY_METRICS + S.FEATURES))
HISTORY = ("failure_share", "activity", *[f"{m}_level" for m in METRICS])

# Reports at the overall failure share that every device's own share is mixed with.
PRIOR_REPORTS = 2.0


def _level(metric: str) -> Column:
    """Mean size of a metric on a logarithmic scale, so single bursts do not dominate."""
    return F.coalesce(F.avg(F.log1p(F.greatest(F.col(metric).cast("double"), F.lit(0.0)))), F.lit(0.0))


def device_history(reports: DataFrame, failure_share: float) -> DataFrame:
    """One row per mac: its failure share (drawn towards `failure_share` when it has few reports),
    how much it reports, and the levels of its quality metrics."""
    n, failures = F.count(F.lit(1)), F.count_if(F.col("bufUnderruns") > 0)
    return reports.groupBy("mac").agg(
        ((failures + PRIOR_REPORTS * failure_share) / (n + PRIOR_REPORTS)).alias("failure_share"),
        F.log1p(n.cast("double")).alias("activity"),
        *[_level(m).alias(f"{m}_level") for m in METRICS],
    )


def failure_forecast(flat: DataFrame, cut: dt.datetime, horizon_days: float = 7, label_days: float = 3,
                     regularisation: float = 0.01) -> DataFrame:
    """mac, risk: the chance that a device with a report before `cut` fails within `horizon_days` from it.

    Only reports before the cut are read. The model learns from failures in the
    last `label_days` before it; the chance is then scaled from that span to the
    horizon as for independent days. When those days hold no failure, or nothing
    but failures, the risk is the device's failure share.
    """
    cut = cut.replace(tzinfo=cut.tzinfo or dt.timezone.utc)
    split = cut - dt.timedelta(days=label_days)
    past = flat.where((F.col("serverDate") < F.lit(cut)) & F.col("mac").isNotNull())
    share = past.agg(F.coalesce(F.avg((F.coalesce("bufUnderruns", F.lit(0)) > 0).cast("double")), F.lit(0.0))).first()[0]

    early = device_history(past.where(F.col("serverDate") < F.lit(split)), share)
    failed = (past.where((F.col("serverDate") >= F.lit(split)) & (F.col("bufUnderruns") > 0))
              .select("mac").distinct().withColumn("failed", F.lit(1.0)))
    assembler = VectorAssembler(inputCols=list(HISTORY), outputCol="history")
    training = assembler.transform(early.join(failed, "mac", "left").fillna(0.0, ["failed"])).select("history", "failed").persist()
    now = device_history(past, share)
    try:
        if training.select("failed").distinct().count() < 2:
            return now.select("mac", F.col("failure_share").alias("risk"))
        model = LogisticRegression(featuresCol="history", labelCol="failed", regParam=regularisation).fit(training)
    finally:
        training.unpersist()
    chance = vector_to_array(F.col("probability"))[1]
    scored = model.transform(assembler.transform(now))
    return scored.select("mac", (1 - F.pow(1 - chance, F.lit(horizon_days / label_days))).alias("risk"))
