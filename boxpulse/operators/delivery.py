"""Delivery quality of the raw stream: late reports, redelivered copies and producer retries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxpulse.operators import parse as P
from boxpulse.operators.profile import utc_day

# A report is late when its device time is more than this many seconds before its receive time.
LATE_AFTER_SECONDS = 3600


def late_reports(lines: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per UTC receive day: well-formed reports, how many arrived late, that share, and the longest delay in hours.

    Copies of a record count once. The delay is received_at minus the device
    time mesDate; reports dated after their receipt count as not late.
    """
    parsed = P.parse_lines(P.spread(lines.select("record_id", "value", "received_at")), keep=("record_id", "received_at"))
    good = parsed.where(F.col(P.REASON).isNull()).select(
        "record_id", "received_at",
        ((F.unix_micros("received_at") - F.unix_micros("mesDate")) / 3.6e9).alias("delay_hours"),
    ).distinct()
    late = F.col("delay_hours") > late_after_seconds / 3600.0
    per_day = good.groupBy(utc_day(F.col("received_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(late).alias("late"),
        F.max(F.when(late, F.col("delay_hours"))).alias("max_delay_hours"),
    )
    return per_day.select("day", "reports", "late", (F.col("late") / F.col("reports")).alias("share"), "max_delay_hours")


def redelivery_stats(lines: DataFrame) -> DataFrame:
    """Per UTC receive day: rows received, distinct records, redelivered copies (rows minus records),
    and retried records: records whose non-empty line was already sent under a lower record_id.

    Copies of a record are identical rows, so each line's records are distinct
    ids and all but the lowest are retries: per day, retried = records with a
    non-empty line minus lines first sent that day. The line text is shuffled
    once, by an aggregate combined map-side (a line repeated very often is
    reduced in each task before it moves); records are counted on
    (record_id, day, flag), a few bytes each, and the rest joins per-day rows.
    """
    day = utc_day(F.col("received_at")).alias("day")
    has_text = F.col("value").isNotNull() & (F.col("value") != "")
    rows = lines.groupBy(day).agg(F.count(F.lit(1)).alias("rows"))
    recs = lines.select("record_id", day, has_text.alias("has_text")).distinct()
    per_day = recs.groupBy("day").agg(F.count(F.lit(1)).alias("records"), F.count_if("has_text").alias("texts"))
    first_days = (lines.where(has_text).groupBy("value").agg(F.min_by(day, F.col("record_id")).alias("day"))
                  .groupBy("day").agg(F.count(F.lit(1)).alias("firsts")))
    out = rows.join(per_day, "day").join(first_days, "day", "left")
    return out.select("day", "rows", "records", (F.col("rows") - F.col("records")).alias("redelivered"),
                      (F.col("texts") - F.coalesce("firsts", F.lit(0))).cast("long").alias("retried"))
