"""Named queries over a folder of stored tables (`<folder>/<table>.parquet`).

Each function takes a session and the folder, reads whole tables and returns
a lazy DataFrame (jobs that must store results write them first, to a fresh
folder under spark.checkpoint.dir unless a target is given, and return what
they wrote). These are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxpulse import schema as S
from boxpulse.operators import delivery as D
from boxpulse.operators import kmeans as K
from boxpulse.operators import membership as M
from boxpulse.operators import parse as P
from boxpulse.operators import profile as R
from boxpulse.operators import refine as RF
from boxpulse.operators import stream_update as U
from boxpulse.operators import viewing as VW
from boxpulse.operators.forecast import failure_forecast
from boxpulse.plans.kmeans import kmeans_training as train_kmeans
from boxpulse.plans.kmeans import read_users
from boxpulse.plans.refine import refine_memberships
from boxpulse.plans.report import write_statistics_report
from boxpulse.session import scratch_path
from boxpulse.sources.tables import append_named_table, append_table, flat_messages, nest_messages, read_if_exists, read_table

STREAM_K = 5          # clusters of the stored streaming model
MEMBERSHIP_K = 4      # clusters of the stored membership tables
SEED = 42


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "telemetry_lines")


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The stored messages as 47 flat fields."""
    return flat_messages(read_table(spark, folder, "stb_messages"))


def device_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "device_memberships")


def attribute_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "attribute_memberships")


def stored_centers(spark: SparkSession, folder: str, k: int = STREAM_K) -> K.Centers:
    centers, _, _ = K.collect_model(K.newest_complete_model(read_table(spark, folder, "model_state"), k))
    return centers


# Raw lines -------------------------------------------------------------------

def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    return P.parse_messages(lines(spark, folder))


def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    return P.rejected_lines(lines(spark, folder))


def failure_filter(spark: SparkSession, folder: str) -> DataFrame:
    return P.failure_lines(lines(spark, folder))


def raw_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return P.raw_feature_vectors(lines(spark, folder))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return P.row_counts(lines(spark, folder))


def top_failure_devices(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The n macs with the most well-formed failure records, from raw lines."""
    failing = P.failure_messages(lines(spark, folder)).select("record_id", "mac").distinct()
    counts = failing.groupBy("mac").agg(F.count(F.lit(1)).alias("failures"))
    return R.top_by_count(counts, "mac", "failures", n)


def late_reports(spark: SparkSession, folder: str) -> DataFrame:
    return D.late_reports(lines(spark, folder))


def redelivery_stats(spark: SparkSession, folder: str) -> DataFrame:
    return D.redelivery_stats(lines(spark, folder))


def message_append(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Parse the raw lines and append them to a nested message table (created if absent).

    Returns the appended rows read back from the files this append wrote, as
    47 flat fields; rows already in the table are kept and not returned.
    """
    table = table or scratch_path(spark, "messages")
    before = set(_table_files(spark, table))
    append_table(nest_messages(P.parse_messages(lines(spark, folder))), table)
    written = [f for f in _table_files(spark, table) if f not in before]
    if not written:
        return flat_messages(spark.createDataFrame([], S.MESSAGE_SCHEMA))
    return flat_messages(spark.read.schema(S.MESSAGE_SCHEMA).parquet(*written))


def named_table_append(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Parse the raw lines, append them to a message table known to the catalog by name, and read it all back."""
    append_named_table(nest_messages(P.parse_messages(lines(spark, folder))), table)
    return flat_messages(spark.table(table))


def _table_files(spark: SparkSession, table: str) -> list[str]:
    """Data files of a table (file listing only; no data is read)."""
    return read_if_exists(spark, table, S.MESSAGE_SCHEMA).inputFiles()


# Stored messages: scans, filters, profile ---------------------------------------

def message_scan(spark: SparkSession, folder: str) -> DataFrame:
    return messages(spark, folder)


def valid_metric_rows(spark: SparkSession, folder: str, metric: str = "lost") -> DataFrame:
    return R.valid_metric_rows(messages(spark, folder), metric)


def exclude_placeholders(spark: SparkSession, folder: str, field: str = "playerUrl") -> DataFrame:
    return R.exclude_placeholders(messages(spark, folder), field)


def limit_messages(spark: SparkSession, folder: str, n: int = 50) -> DataFrame:
    return R.limit_messages(messages(spark, folder), n)


def describe_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return R.describe_metrics(messages(spark, folder))


def describe_valid_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return R.describe_valid_metrics(messages(spark, folder))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.category_counts(messages(spark, folder))


def player_url_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.player_url_counts(messages(spark, folder))


def account_counts(spark: SparkSession, folder: str) -> DataFrame:
    return R.account_counts(messages(spark, folder))


def top_devices(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_devices(messages(spark, folder))


def top_device_messages(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_device_messages(messages(spark, folder))


def unknown_marker_rates(spark: SparkSession, folder: str) -> DataFrame:
    return R.unknown_marker_rates(messages(spark, folder))


def failure_rate_by_device(spark: SparkSession, folder: str) -> DataFrame:
    return R.failure_rate_by_device(messages(spark, folder))


def viewing_sessions(spark: SparkSession, folder: str, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """What each device watched: its sessions per channel, with their length and playback failures."""
    return VW.viewing_sessions(messages(spark, folder), gap)


def failure_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """What failing reports have in common, over every combination of the categorical fields."""
    return VW.failure_combinations(messages(spark, folder))


def device_failure_trend(spark: SparkSession, folder: str) -> DataFrame:
    return R.device_failure_trend(messages(spark, folder))


def device_failure_forecast(spark: SparkSession, folder: str, cut: dt.datetime = dt.datetime(2026, 10, 8)) -> DataFrame:
    """Each device's chance of a playback failure in the week from `cut` (UTC), from its earlier reports."""
    return failure_forecast(messages(spark, folder), cut)


def distinct_devices(spark: SparkSession, folder: str) -> DataFrame:
    return R.distinct_devices(messages(spark, folder))


def approx_device_count(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_device_count(messages(spark, folder))


def approx_metric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return R.approx_metric_quantiles(messages(spark, folder))


def statistics_report(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the statistics report as one table and return it."""
    return write_statistics_report(spark, messages(spark, folder), path or scratch_path(spark, "statistics_report"))


# Memberships --------------------------------------------------------------------

def distinct_attribute_values(spark: SparkSession, folder: str) -> DataFrame:
    return M.distinct_attribute_values(messages(spark, folder))


def device_attribute_counts(spark: SparkSession, folder: str) -> DataFrame:
    return M.device_attribute_counts(messages(spark, folder))


def new_devices(spark: SparkSession, folder: str) -> DataFrame:
    return M.new_devices(messages(spark, folder), device_table(spark, folder))


def new_attribute_values(spark: SparkSession, folder: str) -> DataFrame:
    return M.new_attribute_values(messages(spark, folder), attribute_table(spark, folder))


def init_device_memberships(spark: SparkSession, folder: str, k: int = MEMBERSHIP_K, seed: int = SEED) -> DataFrame:
    return M.init_device_memberships(messages(spark, folder), k, seed)


def init_attribute_memberships(spark: SparkSession, folder: str, k: int = MEMBERSHIP_K, seed: int = SEED) -> DataFrame:
    return M.init_attribute_memberships(messages(spark, folder), S.ATTRIBUTE_FIELDS, k, seed)


def weight_sum_violations(spark: SparkSession, folder: str) -> DataFrame:
    return M.weight_sum_violations(device_table(spark, folder))


def attribute_weight_violations(spark: SparkSession, folder: str) -> DataFrame:
    return M.attribute_weight_violations(attribute_table(spark, folder))


def joint_weights(spark: SparkSession, folder: str) -> DataFrame:
    return M.joint_weights(device_table(spark, folder), attribute_table(spark, folder))


def marginal_weights(spark: SparkSession, folder: str) -> DataFrame:
    return M.marginal_weights(device_table(spark, folder), attribute_table(spark, folder))


def allocated_weight(spark: SparkSession, folder: str) -> DataFrame:
    return M.allocated_weight(messages(spark, folder), device_table(spark, folder))


def ordered_memberships(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return M.ordered_memberships(device_table(spark, folder), n)


def membership_table_check(spark: SparkSession, folder: str, k: int = MEMBERSHIP_K) -> DataFrame:
    return M.membership_table_check(device_table(spark, folder), attribute_table(spark, folder), k)


def soft_membership_refinement(spark: SparkSession, folder: str, k: int = MEMBERSHIP_K, iterations: int = 10,
                               seed: int = SEED) -> DataFrame:
    """Refined device and attribute memberships as rows (kind, mac, columnName, value, cluster, weight)."""
    fitted = refine_memberships(spark, messages(spark, folder), device_table(spark, folder), attribute_table(spark, folder),
                                k, iterations, seed)
    return RF.as_long(fitted.q, fitted.j)


# K-means ------------------------------------------------------------------------

def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return K.feature_vectors(messages(spark, folder))


def sentinel_to_zero(spark: SparkSession, folder: str) -> DataFrame:
    return K.sentinel_to_zero(K.feature_vectors(messages(spark, folder)))


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    return K.assign(K.feature_vectors(messages(spark, folder)), stored_centers(spark, folder))


def kmeans_cost(spark: SparkSession, folder: str) -> DataFrame:
    return K.cost(K.feature_vectors(messages(spark, folder)), stored_centers(spark, folder))


def kmeans_centers(spark: SparkSession, folder: str) -> DataFrame:
    return K.centers_long(K.newest_complete_model(read_table(spark, folder, "model_state"), STREAM_K))


def device_cluster_counts(spark: SparkSession, folder: str) -> DataFrame:
    assigned = K.assign(K.feature_vectors(messages(spark, folder)), stored_centers(spark, folder))
    return K.device_cluster_counts(assigned)


def device_main_cluster(spark: SparkSession, folder: str) -> DataFrame:
    assigned = K.assign(K.feature_vectors(messages(spark, folder)), stored_centers(spark, folder))
    return K.device_main_cluster(assigned)


def cluster_attribute_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Which attribute values are over-represented among the reports of each stored cluster."""
    vectors = K.feature_vectors(messages(spark, folder), keep=S.CATEGORY_FIELDS)
    return K.cluster_attribute_profile(K.assign(vectors, stored_centers(spark, folder), keep=S.CATEGORY_FIELDS))


def cumulative_cluster_counts(spark: SparkSession, folder: str) -> DataFrame:
    return K.cumulative_cluster_counts(read_table(spark, folder, "cluster_counts"))


def kmeans_fit(spark: SparkSession, folder: str, k: int = STREAM_K, max_iter: int = 20, seed: int = 1) -> DataFrame:
    return K.fit_frame(K.feature_vectors(messages(spark, folder)), k, max_iter, seed)


def kmeans_training(spark: SparkSession, folder: str, k: int = STREAM_K, max_iter: int = 20, seed: int = 1,
                    output_folder: str | None = None) -> DataFrame:
    """Run the batch k-means job and return the users table it stored."""
    result = train_kmeans(spark, messages(spark, folder), output_folder or scratch_path(spark, "kmeans"), k, max_iter, seed)
    return read_users(spark, result)


def kmeans_cost_by_k(spark: SparkSession, folder: str, max_iter: int = 20, seed: int = 1) -> DataFrame:
    return K.cost_by_k(K.feature_vectors(messages(spark, folder)), tuple(range(2, 11)), max_iter, seed)


def stream_model_resume(spark: SparkSession, folder: str, k: int = STREAM_K) -> DataFrame:
    return K.newest_complete_model(read_table(spark, folder, "model_state"), k)


def stream_kmeans_update(spark: SparkSession, folder: str, k: int = STREAM_K, decay: float = U.DECAY) -> DataFrame:
    """One forgetting k-means step from the newest complete stored model, all reports as one batch."""
    centers, weights, version = K.collect_model(K.newest_complete_model(read_table(spark, folder, "model_state"), k))
    vectors = K.feature_vectors(messages(spark, folder))
    new_c, new_w, _ = U.update(vectors, centers, weights, decay)
    return K.model_frame(spark, new_c, new_w, version + 1)
