"""Soft cluster memberships of devices (Q) and attribute values (J).

Q holds (mac, cluster, pvod) and should sum to 1 per mac; J holds (cluster,
columnName, value, pvod) and should sum to 1 per attribute value. N counts
reports per device and attribute value. H is Q x J per cluster; summed over
clusters it is the matrix product of Q and J.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from boxpulse import schema as S
from boxpulse.functions.joins import join_small
from boxpulse.functions.weights import stick_breaking_units, units_to_weight

ATTRIBUTE_KEY = ["columnName", "value"]


def clusters_present(k: int) -> Column:
    """Aggregate: how many of the clusters 1..k a group has rows for (other cluster numbers ignored).

    For k up to 63 the clusters seen are OR-ed into one bit mask, a plain
    aggregate combined map-side; a distinct count inside a grouped aggregate
    would make Spark expand every row and aggregate twice.
    """
    in_range = F.col("cluster").between(1, k)
    if k > 63:
        return F.count_distinct(F.when(in_range, F.col("cluster")))
    bit = F.pow(F.lit(2.0), F.col("cluster") - 1).cast("long")  # exact: powers of two up to 2^62
    return F.bit_count(F.coalesce(F.bit_or(F.when(in_range, bit)), F.lit(0).cast("long"))).cast("long")


def attribute_pairs(flat: DataFrame, columns: tuple[str, ...] = S.ATTRIBUTE_FIELDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Long form (keep..., columnName, value) of the chosen columns, NULL values left out."""
    stacked = flat.select(
        *keep,
        F.stack(F.lit(len(columns)), *[x for c in columns for x in (F.lit(c), F.col(c).cast("string"))])
        .alias("columnName", "value"),
    )
    return stacked.where(F.col("value").isNotNull())


def distinct_attribute_values(flat: DataFrame, columns: tuple[str, ...] = S.ATTRIBUTE_FIELDS) -> DataFrame:
    return attribute_pairs(flat, columns).distinct()


def device_attribute_counts(flat: DataFrame, columns: tuple[str, ...] = S.ATTRIBUTE_FIELDS) -> DataFrame:
    """N: reports per (mac, columnName, value), as (mac, value, count, columnName)."""
    pairs = attribute_pairs(flat.where(F.col("mac").isNotNull()), columns, keep=("mac",))
    counts = pairs.groupBy("mac", "columnName", "value").agg(F.count(F.lit(1)).alias("count"))
    return counts.select("mac", "value", "count", "columnName")


def reporting_devices(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("mac").isNotNull()).select("mac").distinct()


def missing_keys(keys: DataFrame, table: DataFrame, key: list[str]) -> DataFrame:
    """Distinct `keys` rows with no row in `table`.

    Written as a left join on the distinct stored keys plus a NULL test
    rather than an anti join: the optimizer would push an anti join below
    the de-duplication of `keys` and join every raw row; this way each side
    is reduced to distinct keys (combined map-side) before it is shuffled.
    """
    stored = table.select(*key).distinct().withColumn("__stored", F.lit(True))
    return keys.join(stored, key, "left").where(F.col("__stored").isNull()).select(*key)


def new_devices(flat: DataFrame, q: DataFrame) -> DataFrame:
    """Macs that report but have no row at all in Q."""
    return missing_keys(reporting_devices(flat), q, ["mac"])


def new_attribute_values(flat: DataFrame, j: DataFrame, columns: tuple[str, ...] = S.ATTRIBUTE_FIELDS) -> DataFrame:
    """Attribute values seen in reports with no row in J."""
    return missing_keys(distinct_attribute_values(flat, columns), j, ATTRIBUTE_KEY)


def init_memberships(keys: DataFrame, key_cols: list[str], k: int = 4, seed: int = 42) -> DataFrame:
    """(key..., cluster, pvod): k stick-breaking weights per key that sum to exactly 1."""
    units = stick_breaking_units([F.col(c) for c in key_cols], k, seed)
    exploded = keys.select(*key_cols, F.posexplode(units).alias("pos", "units"))
    return exploded.select(*key_cols, (F.col("pos") + 1).cast("int").alias("cluster"), units_to_weight(F.col("units")).alias("pvod"))


def init_device_memberships(flat: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Q for every distinct reporting mac."""
    return init_memberships(reporting_devices(flat), ["mac"], k, seed)


def init_attribute_memberships(flat: DataFrame, columns: tuple[str, ...] = S.ATTRIBUTE_FIELDS, k: int = 4, seed: int = 42) -> DataFrame:
    """J for every distinct attribute value of the chosen columns."""
    q = init_memberships(distinct_attribute_values(flat, columns), ATTRIBUTE_KEY, k, seed)
    return q.select("cluster", "columnName", "value", "pvod")


def cluster_count(table: DataFrame) -> DataFrame:
    """One row: the number of distinct cluster values."""
    return table.agg(F.count_distinct("cluster").cast("long").alias("clusters"))


def weight_sums(table: DataFrame, key: list[str]) -> DataFrame:
    """Exact decimal sum of pvod per key, every row counted."""
    return table.groupBy(*key).agg(F.sum("pvod").cast("decimal(21,10)").alias("checksum"))


def weight_sum_violations(q: DataFrame) -> DataFrame:
    """Macs whose weights do not sum to exactly 1: mac, checksum."""
    return weight_sums(q, ["mac"]).where(F.col("checksum") != 1)


def attribute_weight_violations(j: DataFrame) -> DataFrame:
    """Attribute values whose weights do not sum to exactly 1: columnName, value, checksum."""
    return weight_sums(j, ATTRIBUTE_KEY).where(F.col("checksum") != 1)


def valid_device_rows(q: DataFrame) -> DataFrame:
    """Every row of the macs whose weights sum to exactly 1 (repeated rows kept)."""
    return q.join(weight_sum_violations(q).select("mac"), "mac", "left_anti").select(*q.columns)


def joint_weights(q: DataFrame, j: DataFrame) -> DataFrame:
    """H: Q left-joined to J on cluster, pvodQJ = Q pvod x J pvod, exact and not normalised.

    There are only k clusters, so J goes to every task (size checked) instead
    of shuffling Q onto k tasks.
    """
    jj = j.select("cluster", "columnName", "value", F.col("pvod").alias("jpvod"))
    h = join_small(q, jj, ["cluster"], "left")
    return h.select(
        "mac", "cluster", "columnName", "value",
        (F.col("pvod") * F.col("jpvod")).cast("decimal(23,20)").alias("pvodQJ"),
    )


def marginal_weights(q: DataFrame, j: DataFrame) -> DataFrame:
    """Sum over clusters of Q x J per (mac, columnName, value) that share a cluster.

    Q is laid out by device before the join, so the products of a device are
    added up where they arise and never shuffled.
    """
    jj = j.select("cluster", "columnName", "value", F.col("pvod").alias("jpvod"))
    h = join_small(q.select("mac", "cluster", "pvod").repartition("mac"), jj, ["cluster"], "inner")
    prod = (F.col("pvod") * F.col("jpvod")).cast("decimal(23,20)")
    return h.groupBy("mac", "columnName", "value").agg(F.sum(prod).cast("decimal(33,20)").alias("weight"))


def allocated_weight(flat: DataFrame, q: DataFrame) -> DataFrame:
    """Per reporting mac, the weight Q already gives it (NULL when none)."""
    sums = q.groupBy("mac").agg(F.sum("pvod").cast("decimal(21,10)").alias("sum_pvod"))
    return reporting_devices(flat).join(sums, "mac", "left")


def ordered_memberships(q: DataFrame, n: int = 100) -> DataFrame:
    """The first n rows of Q by mac, cluster and pvod, numbered from 1."""
    order = [F.col("mac").asc(), F.col("cluster").asc(), F.col("pvod").asc()]
    top = q.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"), "mac", "cluster", "pvod")


def table_check(table: DataFrame, name: str, key: list[str], k: int = 4) -> DataFrame:
    """Health of one membership table: rows, keys, clusters, bad_keys, missing, ok."""
    per_key = table.groupBy(*key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("pvod").alias("total"),
        clusters_present(k).alias("present"),
    )
    summary = per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("keys"),
        F.count_if(F.col("total") != 1).cast("long").alias("bad_keys"),
        F.count_if(F.col("present") < k).cast("long").alias("missing"),
    )
    clusters = cluster_count(table).scalar()
    return summary.select(
        F.lit(name).alias("table_name"), "rows", "keys", clusters.alias("clusters"), "bad_keys", "missing",
        ((clusters == k) & (F.col("bad_keys") == 0)).alias("ok"),
    )


def membership_table_check(q: DataFrame, j: DataFrame, k: int = 4) -> DataFrame:
    return table_check(q, "device_memberships", ["mac"], k).unionByName(
        table_check(j, "attribute_memberships", ATTRIBUTE_KEY, k))
