"""What viewers experienced: viewing sessions, and what reports with playback failures have in common."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boxpulse import schema as S


def viewing_sessions(flat: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """(mac, channelId, started, ended, reports, failures) per session.

    A session is a longest run of a device's consecutive reports on one channel,
    each at most `gap` after the one before. Reports without a channel (NULL or
    below 0) end a session; at equal times they come first, then lower channels.
    Reports without mac or mesDate are left out.

    Runs are built per device and hour, then those of a device are joined, so
    the reports of a device that sends very many are spread over tasks.
    """
    pause = F.lit(gap)
    reports = flat.where("mac IS NOT NULL AND mesDate IS NOT NULL").select(
        "mac", F.date_trunc("hour", "mesDate").alias("hour"), "mesDate",
        F.when(F.col("channelId") >= 0, F.col("channelId")).alias("channelId"), (F.col("bufUnderruns") > 0).alias("failed"))
    order = Window.partitionBy("mac", "hour").orderBy("mesDate", F.asc_nulls_first("channelId"))
    goes_on = F.col("channelId").eqNullSafe(F.lag("channelId").over(order)) & (
        F.col("channelId").isNull() | (F.col("mesDate") <= F.lag("mesDate").over(order) + pause))
    runs = reports.withColumn("starts", (~goes_on).cast("int")).withColumn("run", F.sum("starts").over(order.rowsBetween(
        Window.unboundedPreceding, 0))).groupBy("mac", "hour", "run", "channelId").agg(
        F.min("mesDate").alias("started"), F.max("mesDate").alias("ended"), F.count(F.lit(1)).alias("reports"),
        F.count_if("failed").alias("failures"))

    order = Window.partitionBy("mac").orderBy("hour", "run")
    goes_on = F.coalesce((F.col("channelId") == F.lag("channelId").over(order)) & (
        F.col("started") <= F.lag("ended").over(order) + pause), F.lit(False))
    sessions = runs.withColumn("starts", (~goes_on).cast("int")).withColumn("session", F.sum("starts").over(order.rowsBetween(
        Window.unboundedPreceding, 0)))
    return sessions.where("channelId IS NOT NULL").groupBy("mac", "channelId", "session").agg(
        F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("reports").alias("reports"),
        F.sum("failures").alias("failures")).drop("session")


def failure_combinations(flat: DataFrame, columns: tuple[str, ...] = S.CATEGORY_FIELDS) -> DataFrame:
    """(columns..., reports, failures, share, lift) for every combination of values of one or more columns.

    Columns outside a combination are NULL in its row; a report with NULL in a
    column belongs to no combination that uses it. share is the part of the reports
    that failed, lift how many times the share over all reports that is (NULL if
    none failed). Reports are counted per full set of values first, so the
    combinations are made from as many rows as there are such sets.
    """
    sets = flat.groupBy(*columns).agg(F.count(F.lit(1)).alias("reports"), F.count_if(F.col("bufUnderruns") > 0).alias("failures"))
    chosen = sets.withColumn("__chosen", F.explode(F.sequence(F.lit(1), F.lit(2 ** len(columns) - 1))))
    used = [F.col("__chosen").bitwiseAND(2 ** i) > 0 for i in range(len(columns))]
    for column, use in zip(columns, used):
        chosen = chosen.where(~use | F.col(column).isNotNull())
    counts = chosen.select(*[F.when(use, F.col(c)).alias(c) for c, use in zip(columns, used)], "reports", "failures").groupBy(*columns).agg(
        F.sum("reports").alias("reports"), F.sum("failures").alias("failures"))
    overall = sets.agg(F.sum("failures") / F.sum("reports")).scalar()
    share = F.col("failures") / F.col("reports")
    return counts.withColumn("share", share).withColumn("lift", F.try_divide("share", overall))
