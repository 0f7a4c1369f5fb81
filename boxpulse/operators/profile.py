"""Profiling the stored reports: summaries, frequencies, top devices, data quality.

Summaries that cover many metrics are one global aggregate over one scan (no
grouping keys, so each task keeps a single buffer row and the shuffle moves
one row per task); the wide result row is then turned into one row per metric
with `stack`. Frequency tables unpivot first and group once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from boxpulse import schema as S
from boxpulse.functions.validity import known, known_rule, known_value

# Placeholder texts of the profiled text fields.
PLACEHOLDERS = {"playerUrl": ("X",), "serviceAccountNumber": ("-1", "N/A")}


def _stack(row: DataFrame, metrics: tuple[str, ...], stats: tuple[str, ...]) -> DataFrame:
    """One wide row with columns `<metric>__<stat>` to one row per metric."""
    args = []
    for m in metrics:
        args.append(F.lit(m))
        args.extend(F.col(f"{m}__{s}") for s in stats)
    return row.select(F.stack(F.lit(len(metrics)), *args).alias("metric", *stats))


def _summary_aggs(metric: str, value: Column) -> list[Column]:
    v = value.cast("double")
    return [
        F.count(v).alias(f"{metric}__count"),
        F.avg(v).alias(f"{metric}__mean"),
        F.stddev_samp(v).alias(f"{metric}__stddev"),
        F.min(v).alias(f"{metric}__min"),
        F.max(v).alias(f"{metric}__max"),
    ]


_SUMMARY = ("count", "mean", "stddev", "min", "max")


def describe_metrics(flat: DataFrame, metrics: tuple[str, ...] = S.DESCRIBED_METRICS) -> DataFrame:
    """count, mean, sample stddev, min and max of each metric, markers counted as values."""
    aggs = [a for m in metrics for a in _summary_aggs(m, F.col(m))]
    return _stack(flat.agg(*aggs), metrics, _SUMMARY)


def describe_valid_metrics(flat: DataFrame, metrics: tuple[str, ...] = S.QUALITY_METRICS) -> DataFrame:
    """The same summary, each metric over only the rows where it is known; 20 rows even when empty."""
    aggs = [a for m in metrics for a in _summary_aggs(m, known_value(m))]
    return _stack(flat.agg(*aggs), metrics, _SUMMARY)


def unknown_marker_rates(flat: DataFrame, metrics: tuple[str, ...] = S.QUALITY_METRICS) -> DataFrame:
    """Per metric: total rows, rows where it is unknown (NULL included) and that share."""
    aggs = [F.count(F.lit(1)).alias("__total")]
    aggs += [F.count_if(~known(m)).alias(f"{m}__unknown") for m in metrics]
    row = flat.agg(*aggs)
    for m in metrics:
        row = row.withColumn(f"{m}__total", F.col("__total"))
    stacked = _stack(row, metrics, ("total", "unknown"))
    return stacked.withColumn(
        "share", F.when(F.col("total") > 0, F.col("unknown") / F.col("total")).cast("double")
    )


def valid_metric_rows(flat: DataFrame, metric: str = "lost") -> DataFrame:
    """Rows in which `metric` is known, unchanged."""
    return flat.where(known_rule(metric))


def exclude_placeholders(flat: DataFrame, field: str = "playerUrl", placeholders: tuple[str, ...] | None = None) -> DataFrame:
    """Rows whose `field` is neither NULL nor exactly one of its placeholder texts."""
    values = placeholders if placeholders is not None else PLACEHOLDERS.get(field, ("X",))
    return flat.where(F.col(field).isNotNull() & ~F.col(field).isin(*values))


def limit_messages(flat: DataFrame, n: int = 50) -> DataFrame:
    """Any n rows, for development runs. The scan stops once n rows are found."""
    return flat.limit(n)


def category_counts(flat: DataFrame, columns: tuple[str, ...] = S.CATEGORY_FIELDS) -> DataFrame:
    """Frequency of every value of each categorical column; NULL is its own value."""
    long = flat.select(
        F.stack(F.lit(len(columns)), *[x for c in columns for x in (F.lit(c), F.col(c).cast("string"))])
        .alias("columnName", "value")
    )
    return long.groupBy("columnName", "value").agg(F.count(F.lit(1)).alias("count"))


def value_counts_with_total(flat: DataFrame, field: str, placeholders: tuple[str, ...]) -> DataFrame:
    """Count per distinct known value of `field`, beside the number of counted rows.

    The total is a scalar subquery over the grouped counts: it reuses their
    shuffle, is computed once, and reaches every row as a constant.
    """
    counts = (exclude_placeholders(flat, field, placeholders)
              .groupBy(field).agg(F.count(F.lit(1)).alias("count")))
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long")).scalar()
    return counts.select(field, "count", total.alias("countAll"))


def player_url_counts(flat: DataFrame) -> DataFrame:
    """How often each known player URL occurs, beside the number of rows with a known URL."""
    return value_counts_with_total(flat, "playerUrl", PLACEHOLDERS["playerUrl"])


def account_counts(flat: DataFrame) -> DataFrame:
    """How often each known service account occurs, beside the number of rows with a known account."""
    return value_counts_with_total(flat, "serviceAccountNumber", PLACEHOLDERS["serviceAccountNumber"])


def top_by_count(counts: DataFrame, key: str, count_col: str, n: int = 10) -> DataFrame:
    """The n keys with the highest count, ties by key; `rank` 1..n.

    Sort plus limit plans as a per-task top-n followed by one merge of n rows
    per task, so no task ever holds more than n rows per partition.
    """
    top = counts.orderBy(F.col(count_col).desc(), F.col(key).asc()).limit(n)
    order = Window.orderBy(F.col(count_col).desc(), F.col(key).asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), key, count_col)


def device_message_counts(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("mac").isNotNull()).groupBy("mac").agg(F.count(F.lit(1)).alias("messages"))


def top_devices(flat: DataFrame, n: int = 10) -> DataFrame:
    """The n macs with the most stored reports: rank, mac, messages."""
    return top_by_count(device_message_counts(flat), "mac", "messages", n)


def top_device_messages(flat: DataFrame, n: int = 10) -> DataFrame:
    """Every report of the n most active devices.

    The top list has at most n rows, so it is broadcast: the semi join then
    runs inside the scan's tasks with no shuffle of the reports.
    """
    top = top_devices(flat, n).select("mac")
    return flat.join(F.broadcast(top), "mac", "left_semi").select(*flat.columns)


def failure_rate_by_device(flat: DataFrame) -> DataFrame:
    """Per mac: reports, reports with buffer underruns, and the failure share."""
    per_mac = (flat.where(F.col("mac").isNotNull()).groupBy("mac")
               .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("bufUnderruns") > 0).alias("failures")))
    return per_mac.withColumn("share", (F.col("failures") / F.col("messages")).cast("double"))


def device_failure_trend(flat: DataFrame) -> DataFrame:
    """Per mac and UTC day of serverDate: reports, failures, failure share, and how the share
    moved since the device's previous reporting day (NULL on its first day).

    Reports are counted per (mac, day) first, combined map-side, so the window
    over each device's days sees one row per day however many reports a busy
    device sends. NULL mac or serverDate is left out.
    """
    per_day = (flat.where(F.col("mac").isNotNull() & F.col("serverDate").isNotNull())
               .groupBy("mac", utc_day(F.col("serverDate")).alias("day"))
               .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("bufUnderruns") > 0).alias("failures")))
    shares = per_day.withColumn("share", (F.col("failures") / F.col("messages")).cast("double"))
    previous = F.lag("share").over(Window.partitionBy("mac").orderBy("day"))
    return shares.select("mac", "day", "messages", "failures", "share", previous.alias("previous_share"),
                         (F.col("share") - previous).alias("change"))


def distinct_devices(flat: DataFrame) -> DataFrame:
    """Distinct macs; case matters, NULL left out."""
    return flat.where(F.col("mac").isNotNull()).select("mac").distinct()


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def approx_device_count(flat: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per UTC day of serverDate (HyperLogLog++ sketches).

    Each task keeps one small sketch per day, so the shuffle is a few KB per
    day however many reports or devices there are.
    """
    days = flat.where(F.col("serverDate").isNotNull()).select(utc_day(F.col("serverDate")).alias("day"), "mac")
    return days.groupBy("day").agg(F.approx_count_distinct("mac", rsd=relative_sd).cast("long").alias("devices"))


def approx_metric_quantiles(
    flat: DataFrame,
    metrics: tuple[str, ...] = S.QUALITY_METRICS,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of each metric over its known values (rank error about 1/accuracy)."""
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    aggs = [F.percentile_approx(known_value(m), list(quantiles), accuracy).alias(m) for m in metrics]
    row = flat.agg(*aggs)
    cols = [F.col(m)[i].cast("double").alias(f"{m}__{name}") for m in metrics for i, name in enumerate(names)]
    return _stack(row.select(*cols), metrics, tuple(names))


def statistics_report(flat: DataFrame) -> DataFrame:
    """The unfiltered and filtered summaries, category frequencies and player URL
    counts as one long table: section, columnName, item, value."""
    def summaries(section: str, df: DataFrame) -> DataFrame:
        stats = df.select(
            "metric",
            F.stack(F.lit(5), *[x for s in _SUMMARY for x in (F.lit(s), F.col(s).cast("double"))]).alias("item", "value"),
        )
        return stats.select(F.lit(section).alias("section"), F.col("metric").alias("columnName"), "item", "value")

    categories = category_counts(flat).select(
        F.lit("category").alias("section"), "columnName", F.col("value").alias("item"), F.col("count").cast("double").alias("value")
    )
    urls = player_url_counts(flat)
    url_rows = urls.select(
        F.lit("player_url").alias("section"), F.lit("playerUrl").alias("columnName"),
        F.col("playerUrl").alias("item"), F.col("count").cast("double").alias("value"),
    )
    total = urls.agg(F.coalesce(F.max("countAll"), F.lit(0))).scalar()
    total_row = flat.sparkSession.range(1).select(
        F.lit("player_url").alias("section"), F.lit("playerUrl").alias("columnName"),
        F.lit(None).cast("string").alias("item"), total.cast("double").alias("value"),
    )
    return (summaries("describe", describe_metrics(flat))
            .unionByName(summaries("describe_valid", describe_valid_metrics(flat)))
            .unionByName(categories).unionByName(url_rows).unionByName(total_row))
