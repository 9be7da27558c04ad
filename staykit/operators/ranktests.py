"""Distributed rank tests: Mann-Whitney U and tie-corrected Kruskal-Wallis H.

Ranks are computed over *distinct values*, never rows: rows are first
aggregated to (value, counts) with map-side partial aggregation, so a table
of billions of 0/1 flags ranks two rows. Mid-ranks need, per distinct value,
the number of smaller rows; that exclusive prefix sum is computed per range
bucket (a window partitioned by bucket) plus broadcast bucket offsets, so no
window ever runs over an unpartitioned table. Only the final one-row
aggregate reaches the driver, where the p-value is evaluated.

Formulas: a value seen t times after c smaller rows has mid-rank
c + (t + 1) / 2; T = sum of t^3 - t over distinct values.
U = R1 - n1 (n1 + 1) / 2, effect 2U / (n1 n2) - 1,
sigma^2 = n1 n2 / 12 * (N + 1 - T / (N (N - 1))),
z = (|U - n1 n2 / 2| - 0.5) / sigma, p = min(1, erfc(z / sqrt 2)).
H = (12 / (N (N + 1)) * sum R_i^2 / n_i - 3 (N + 1)) / (1 - T / (N^3 - N)),
p = chi-square upper tail with k - 1 degrees of freedom,
effect = (H - k + 1) / (N - k).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staykit.sources.store import reliable_checkpoint


def exclusive_prefix_sum(df: DataFrame, order_col: str, weight_col: str, out_col: str, buckets: int | None = None) -> DataFrame:
    """Add ``out_col`` = sum of ``weight_col`` over rows with a smaller
    ``order_col`` (values must be distinct).

    Rows are range-partitioned into ``buckets`` by value; each bucket gets a
    running sum by a window partitioned on the bucket, and the bucket offsets
    (one row per bucket, broadcast) add the totals of earlier buckets."""
    spark = df.sparkSession
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    # Bucket bounds are sampled anew whenever the plan runs, so the bucketed
    # values are stored before their totals and their rows are read.
    ranged = reliable_checkpoint(
        df.repartitionByRange(n_buckets, F.col(order_col)).withColumn("_bucket", F.spark_partition_id())
    )
    totals = ranged.groupBy("_bucket").agg(
        F.sum(weight_col).alias("_bucket_total"),
        F.min(order_col).alias("_bucket_min"),
    )
    # One row per bucket: a tiny table, so this global window is cheap.
    offsets = totals.select(
        "_bucket",
        F.coalesce(
            F.sum("_bucket_total").over(
                Window.orderBy("_bucket_min").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    within = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.join(F.broadcast(offsets), "_bucket")
        .withColumn(out_col, F.coalesce(F.sum(weight_col).over(within), F.lit(0)) + F.col("_offset"))
        .drop("_bucket", "_offset")
    )


@dataclass
class TestResult:
    n1: int
    n2: int
    statistic: float | None
    p_value: float | None
    effect: float | None


def _round(x: float | None, places: int) -> float | None:
    if x is None or isinstance(x, float) and (math.isnan(x) or math.isinf(x)):
        return None
    scale = 10.0**places
    return round(x * scale) / scale


def mann_whitney(df: DataFrame, value: Column | str, side: Column | str) -> TestResult | None:
    """Two-sided U test. ``side`` is 1 or 2 per row (other values and NULL
    values are left out). Returns None when a side has under two values."""
    v = F.col(value) if isinstance(value, str) else value
    s = F.col(side) if isinstance(side, str) else side
    rows = df.select(v.cast("double").alias("v"), s.alias("s")).filter(F.col("v").isNotNull() & F.col("s").isin(1, 2))
    counts = rows.groupBy("v").agg(
        F.count_if(F.col("s") == 1).alias("c1"),
        F.count_if(F.col("s") == 2).alias("c2"),
    ).withColumn("t", F.col("c1") + F.col("c2"))
    ranked = exclusive_prefix_sum(counts, "v", "t", "below")
    t = F.col("t").cast("double")
    mid = F.col("below").cast("double") + (t + 1.0) / 2.0
    agg = ranked.agg(
        F.sum("c1").alias("n1"),
        F.sum("c2").alias("n2"),
        F.sum(F.col("c1").cast("double") * mid).alias("r1"),
        F.sum(t * t * t - t).alias("ties"),
    ).first()
    n1 = int(agg["n1"] or 0)
    n2 = int(agg["n2"] or 0)
    if n1 < 2 or n2 < 2:
        return None
    r1 = float(agg["r1"])
    ties = float(agg["ties"])
    u = r1 - n1 * (n1 + 1) / 2.0
    big_n = float(n1 + n2)
    prod = float(n1) * float(n2)
    effect = 2.0 * u / prod - 1.0
    var = prod / 12.0 * (big_n + 1.0 - ties / (big_n * (big_n - 1.0)))
    p = None
    if var > 0:
        z = (abs(u - prod / 2.0) - 0.5) / math.sqrt(var)
        p = min(1.0, math.erfc(z / math.sqrt(2.0)))
    return TestResult(n1, n2, _round(u, 4), _round(p, 6), _round(effect, 4))


def kruskal_wallis(df: DataFrame, value: Column | str, group: Column | str, min_size: int = 30) -> TestResult | None:
    """Tie-corrected H over groups with at least ``min_size`` non-NULL values.
    The result's n1 is N and n2 is k. Returns None for fewer than two groups."""
    v = F.col(value) if isinstance(value, str) else value
    g = F.col(group) if isinstance(group, str) else group
    rows = df.select(v.cast("double").alias("v"), g.alias("g")).filter(F.col("v").isNotNull() & F.col("g").isNotNull())
    cells = rows.groupBy("g", "v").agg(F.count(F.lit(1)).alias("n"))
    eligible = cells.groupBy("g").agg(F.sum("n").alias("size")).filter(F.col("size") >= min_size).select("g")
    cells = cells.join(eligible, "g", "left_semi")
    per_value = cells.groupBy("v").agg(F.sum("n").alias("t"))
    ranked = exclusive_prefix_sum(per_value, "v", "t", "below")
    t = F.col("t").cast("double")
    mids = ranked.select(F.col("v").alias("value"), (F.col("below").cast("double") + (t + 1.0) / 2.0).alias("mid"), (t * t * t - t).alias("tie"))
    groups = (
        cells.join(mids.select("value", "mid"), F.col("v") == F.col("value"))
        .groupBy("g")
        .agg(F.sum(F.col("n").cast("double") * F.col("mid")).alias("r"), F.sum("n").alias("ni"))
    )
    stats = groups.agg(
        F.sum(F.col("r") * F.col("r") / F.col("ni")).alias("sum_r2"),
        F.count(F.lit(1)).alias("k"),
        F.sum("ni").alias("n"),
    ).first()
    ties = mids.agg(F.sum("tie").alias("ties")).first()["ties"] or 0.0
    k = int(stats["k"] or 0)
    if k < 2:
        return None
    big_n = float(stats["n"])
    h_raw = 12.0 / (big_n * (big_n + 1.0)) * float(stats["sum_r2"]) - 3.0 * (big_n + 1.0)
    correction = 1.0 - float(ties) / (big_n**3 - big_n)
    if correction <= 0:
        return TestResult(int(big_n), k, None, None, None)
    h = h_raw / correction
    p = chi2_sf(h, k - 1)
    effect = (h - k + 1.0) / (big_n - k) if big_n > k else None
    return TestResult(int(big_n), k, _round(h, 4), _round(p, 6), _round(effect, 4))


def _gamma_q(a: float, x: float) -> float:
    """Regularised upper incomplete gamma Q(a, x): a series below a + 1, a
    continued fraction (modified Lentz) above."""
    if x <= 0:
        return 1.0
    log_front = a * math.log(x) - x - math.lgamma(a)
    if x < a + 1.0:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(10000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(log_front))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < tiny:
            d = tiny
        c = b + an / c
        if abs(c) < tiny:
            c = tiny
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return min(1.0, math.exp(log_front) * h)


def chi2_sf(x: float, dof: int) -> float:
    """Upper tail of the chi-square distribution."""
    if x <= 0:
        return 1.0
    return _gamma_q(dof / 2.0, x / 2.0)
