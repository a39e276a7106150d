"""Keyed comparison of two result tables within a numeric tolerance."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ABS_TOL = 1e-6
REL_TOL = 1e-9


def reconcile(left: DataFrame, right: DataFrame, keys: Sequence[str], exact: Sequence[str] = (),
              approx: Sequence[str] = (), atol: float = ABS_TOL, rtol: float = REL_TOL) -> DataFrame:
    """One row per key found on either side, with a status.

    Keys match with NULL equal to NULL. status is 'missing_left' (only on the
    right), 'missing_right' (only on the left), 'duplicate' (a side repeats the
    key), 'differs' (an ``exact`` column differs, or an ``approx`` column is
    off by more than atol + rtol * |right|), else 'match'.
    """
    value_cols = list(exact) + list(approx)

    def side(df: DataFrame, tag: str) -> DataFrame:
        agg = df.groupBy(*keys).agg(
            F.count(F.lit(1)).alias(f"_n{tag}"),
            *[F.first(c).alias(f"{c}{tag}") for c in value_cols])
        return agg.select(*[F.col(k).alias(f"{k}{tag}") for k in keys], f"_n{tag}",
                          *[f"{c}{tag}" for c in value_cols])

    a, b = side(left, "_l"), side(right, "_r")
    cond = [F.col(f"{k}_l").eqNullSafe(F.col(f"{k}_r")) for k in keys]
    j = a.join(b, cond, "full_outer")
    key_cols = [F.coalesce(F.col(f"{k}_l"), F.col(f"{k}_r")).alias(k) for k in keys]
    differs = F.lit(False)
    for c in exact:
        differs = differs | ~F.col(f"{c}_l").eqNullSafe(F.col(f"{c}_r"))
    for c in approx:
        l, r = F.col(f"{c}_l"), F.col(f"{c}_r")
        bad = (F.abs(l - r) > F.lit(atol) + F.lit(rtol) * F.abs(r)) | (l.isNull() != r.isNull())
        differs = differs | F.coalesce(bad, F.lit(False))
    status = (F.when(F.col("_n_l").isNull(), F.lit("missing_left"))
              .when(F.col("_n_r").isNull(), F.lit("missing_right"))
              .when((F.col("_n_l") > 1) | (F.col("_n_r") > 1), F.lit("duplicate"))
              .when(differs, F.lit("differs"))
              .otherwise(F.lit("match")))
    return j.select(*key_cols, status.alias("status"))


def assert_all_match(report: DataFrame) -> DataFrame:
    """Fail when any row's status is not 'match'; return the report otherwise."""
    bad = report.where(F.col("status") != "match").limit(5).collect()
    if bad:
        raise AssertionError(f"results disagree: {[r.asDict() for r in bad]}")
    return report
