"""Distributions and hypothesis tests as distributed aggregates.

Moments, counts and sums are computed by Spark; only one row of sufficient
statistics per test reaches the p-value expression, which itself runs in the
JVM through Commons Math.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.probability import chi_square_upper_p, student_t_two_sided_p
from ledgerline.operators.aggregate import crosstab_long, sort_aggregated
from ledgerline.operators.quantiles import exact_percentiles

ALPHA = 0.05


def _welch_columns(n1: Column, n2: Column, m1: Column, m2: Column, v1: Column, v2: Column) -> dict:
    a = v1 / n1
    b = v2 / n2
    # without any variance in both groups the statistic is undefined: NULL
    t = F.try_divide(m1 - m2, F.sqrt(a + b))
    df = F.try_divide((a + b) * (a + b), a * a / (n1 - 1) + b * b / (n2 - 1))
    p = F.when(t.isNotNull(), student_t_two_sided_p(F.coalesce(t, F.lit(0.0)), F.coalesce(df, F.lit(1.0))))
    return {"t": t, "df": df, "p_value": p, "significant": p < F.lit(ALPHA)}


def welch_t_test(df: DataFrame, group_col: str, first: str, second: str, value: str = "amount") -> DataFrame:
    """Two-sided unequal-variance t-test of ``value`` between two exact group labels.

    Each group needs at least two values or the job fails.
    """
    g, v = F.col(group_col), F.col(value)
    present = v.isNotNull() & ~F.isnan(v)
    in1, in2 = (g == F.lit(first)) & present, (g == F.lit(second)) & present
    mom = df.where(g.isin(first, second)).agg(
        F.count_if(in1).alias("n1"), F.count_if(in2).alias("n2"),
        F.avg(F.when(in1, v)).alias("mean1"), F.avg(F.when(in2, v)).alias("mean2"),
        F.var_samp(F.when(in1, v)).alias("_v1"), F.var_samp(F.when(in2, v)).alias("_v2"))
    counts = mom.select("n1", "n2").first()
    if counts["n1"] < 2 or counts["n2"] < 2:
        raise ValueError(f"each group needs at least 2 values, got {counts['n1']} and {counts['n2']}")
    cols = _welch_columns(F.col("n1"), F.col("n2"), F.col("mean1"), F.col("mean2"), F.col("_v1"), F.col("_v2"))
    return mom.select("n1", "n2", "mean1", "mean2", *[c.alias(k) for k, c in cols.items()])


def pairwise_welch(df: DataFrame, group_col: str, value: str = "amount") -> DataFrame:
    """Welch tests for every unordered pair of groups with at least two values each.

    Moments are aggregated per group first (one shuffle); pairs are formed on
    that one-row-per-group table, never on the rows.
    """
    v = F.col(value)
    mom = (df.where(F.col(group_col).isNotNull() & v.isNotNull() & ~F.isnan(v))
           .groupBy(group_col).agg(F.count(F.lit(1)).alias("n"), F.avg(v).alias("m"), F.var_samp(v).alias("s2"))
           .where(F.col("n") >= 2))
    a = mom.select(*[F.col(c).alias(f"{c}_a") for c in (group_col, "n", "m", "s2")])
    b = mom.select(*[F.col(c).alias(f"{c}_b") for c in (group_col, "n", "m", "s2")])
    pairs = a.join(b, F.col(f"{group_col}_a") < F.col(f"{group_col}_b"))
    cols = _welch_columns(F.col("n_a"), F.col("n_b"), F.col("m_a"), F.col("m_b"), F.col("s2_a"), F.col("s2_b"))
    return pairs.select(
        F.col(f"{group_col}_a").alias("region_a"), F.col(f"{group_col}_b").alias("region_b"),
        F.col("n_a"), F.col("n_b"), F.col("m_a").alias("mean_a"), F.col("m_b").alias("mean_b"),
        *[c.alias(k) for k, c in cols.items()])


def chi_square_test(df: DataFrame, row_key: str, col_key: str) -> DataFrame:
    """Chi-square test of independence on the full R x C table (empty cells included).

    Yates' continuity correction, clamped at zero, applies when dof = 1.
    """
    table = crosstab_long(df, row_key, col_key).persist()
    shape = table.agg(F.countDistinct(row_key).alias("r"), F.countDistinct(col_key).alias("c"),
                      F.sum("count").alias("N")).first()
    r, c, total = shape["r"], shape["c"], shape["N"]
    if r < 2 or c < 2:
        table.unpersist()
        raise ValueError(f"need at least a 2 x 2 table, got {r} x {c}")
    rows = table.groupBy(row_key).agg(F.sum("count").alias("_rt"))
    cols = table.groupBy(col_key).agg(F.sum("count").alias("_ct"))
    dof = (r - 1) * (c - 1)
    cells = (table.join(rows, row_key).join(cols, col_key)
             .withColumn("_e", F.col("_rt") * F.col("_ct") / F.lit(float(total))))
    o, e = F.col("count"), F.col("_e")
    dev = F.greatest(F.abs(o - e) - 0.5, F.lit(0.0)) if dof == 1 else F.abs(o - e)
    stat = cells.agg(F.sum(dev * dev / e).alias("statistic"), F.min("_e").alias("min_expected"))
    p = chi_square_upper_p(F.col("statistic"), F.lit(dof))
    out = stat.select(F.lit(r).cast("int").alias("regions"), F.lit(c).cast("int").alias("categories"),
                      "statistic", F.lit(dof).cast("int").alias("dof"), p.alias("p_value"), "min_expected",
                      (p < F.lit(ALPHA)).alias("significant"))
    return out


def histogram(df: DataFrame, value: str = "amount", bins: int = 50) -> DataFrame:
    """Equal-width bins over [min, max]; bin i holds [lo+(i-1)w, lo+iw), the last also max.

    All bins are present; empty ones count 0.
    """
    v = F.col(value)
    present = df.where(v.isNotNull() & ~F.isnan(v)).select(v.cast("double").alias("v"))
    mm = present.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    spark = df.sparkSession
    if mm["lo"] is None:
        raise ValueError("no values to bin")
    lo, hi = float(mm["lo"]), float(mm["hi"])
    w = (hi - lo) / bins
    x = F.col("v")
    if w > 0:
        guess = F.floor((x - F.lit(lo)) / F.lit(w)).cast("int") + 1
        fixed = (F.when(x < F.lit(lo) + (guess - 1) * F.lit(w), guess - 1)
                 .when(x >= F.lit(lo) + guess * F.lit(w), guess + 1).otherwise(guess))
        b = F.least(F.greatest(fixed, F.lit(1)), F.lit(bins))
    else:
        b = F.lit(bins)
    counts = present.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("bin_start"),
                    (F.lit(lo) + F.col("bin") * F.lit(w)).alias("bin_end"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"))
            .transform(lambda d: sort_aggregated(d, "bin")))


def _kde_partials(grid: list, h: float):
    import numpy as np
    import pandas as pd

    g = np.asarray(grid, dtype="float64")

    def run(batches):
        acc = np.zeros(len(g))
        for pdf in batches:
            x = pdf["v"].to_numpy(dtype="float64")
            c = pdf["c"].to_numpy(dtype="float64")
            for start in range(0, len(x), 4096):
                xs, cs = x[start:start + 4096], c[start:start + 4096]
                z = (g[None, :] - xs[:, None]) / h
                acc += (cs[:, None] * np.exp(-0.5 * z * z)).sum(axis=0)
        yield pd.DataFrame({"k": np.arange(len(g), dtype="int32"), "s": acc})
    return run


def kde(df: DataFrame, value: str = "amount", points: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid, bandwidth s * n^(-1/5).

    Repeated values collapse first (one aggregation); each partition then
    adds its values' kernels on the grid with NumPy and emits one partial
    sum per grid point, and the partials are summed by grid point. No row is
    ever paired with the grid as Spark rows.
    """
    from ledgerline.workers import ship_package

    v = F.col(value)
    present = df.where(v.isNotNull() & ~F.isnan(v)).select(v.cast("double").alias("v"))
    st = present.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                     F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    n = int(st["n"])
    if n < 2 or not st["s"]:
        raise ValueError("need at least two distinct values for a density")
    s, lo, hi = float(st["s"]), float(st["lo"]), float(st["hi"])
    h = s * n ** (-0.2)
    grid = [lo + k * (hi - lo) / (points - 1) for k in range(points)]
    ship_package()
    distinct = present.groupBy("v").agg(F.count(F.lit(1)).cast("double").alias("c"))
    partial = distinct.mapInPandas(_kde_partials(grid, h), "k int, s double")
    sums = partial.groupBy("k").agg(F.sum("s").alias("s"))
    norm = 1.0 / (n * h * math.sqrt(2.0 * math.pi))
    scale = n * (hi - lo) / bins
    xs = F.element_at(F.array(*[F.lit(g) for g in grid]), F.col("k") + 1)
    return sort_aggregated(sums.select("k", xs.alias("x"), (F.col("s") * F.lit(norm)).alias("density"))
                           .withColumn("scaled", F.col("density") * F.lit(scale)), "k")


def box_stats(df: DataFrame, group_col: str, value: str = "amount", factor: float = 1.5) -> DataFrame:
    """Per-group quartiles, whiskers at the furthest values inside 1.5 IQR, and outlier counts.

    NULL groups are dropped. Quartiles are exact;
    the whiskers need one more grouped aggregate against the per-group fences.
    """
    v = F.col(value)
    clean = df.where(F.col(group_col).isNotNull() & v.isNotNull() & ~F.isnan(v))
    q = exact_percentiles(clean, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}, [group_col])
    r = F.col("q3") - F.col("q1")
    fences = q.select(group_col, "n", "q1", "median", "q3",
                      (F.col("q1") - factor * r).alias("_lo"), (F.col("q3") + factor * r).alias("_hi"))
    j = clean.select(group_col, v.alias("_v")).join(fences, group_col)
    return j.groupBy(group_col, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("whisker_low"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("whisker_high"),
        F.count_if((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi"))).alias("outliers"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation for every ordered pair, pairwise-complete, NULL when undefined.

    One aggregate computes the co-moments of each unordered pair.
    """
    cols = list(columns)

    def x(c):
        col = F.col(c).cast("double")
        return F.when(~F.isnan(col), col)

    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            aggs += [F.regr_count(x(b), x(a)).alias(f"n|{a}|{b}"),
                     F.regr_sxy(x(b), x(a)).alias(f"sxy|{a}|{b}"),
                     F.regr_sxx(x(b), x(a)).alias(f"sxx|{a}|{b}"),
                     F.regr_syy(x(b), x(a)).alias(f"syy|{a}|{b}")]
    m = df.agg(*aggs)
    entries = []
    for a in cols:
        for b in cols:
            i, j = (a, b) if cols.index(a) <= cols.index(b) else (b, a)
            n = F.col(f"`n|{i}|{j}`")
            sxy, sxx, syy = F.col(f"`sxy|{i}|{j}`"), F.col(f"`sxx|{i}|{j}`"), F.col(f"`syy|{i}|{j}`")
            defined = (n >= 2) & (sxx > 0) & (syy > 0)
            corr = F.when(defined, F.lit(1.0) if a == b else sxy / F.sqrt(sxx * syy))
            if a != b:
                corr = F.when(defined, F.least(F.greatest(sxy / F.sqrt(sxx * syy), F.lit(-1.0)), F.lit(1.0)))
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                    n.cast("bigint").alias("pairs"), corr.alias("corr")))
    return m.select(F.inline(F.array(*entries)))
