"""Exact and approximate order statistics that scale past one task's memory.

Spark's exact ``percentile`` keeps every distinct value of a group in a single
aggregation buffer, which does not survive a very large column. The exact form
here takes two scans and gathers only a thin slice of a group in one place:

1. per group: the number of values and, around each target, a bracket of two
   approximate percentiles that is wider than the error of their sketch;
2. per group and target: the values inside the bracket with their counts, and
   how many lie below it. A running count over them finds the target ranks.

A slice holds about ``6 * n / accuracy`` distinct values; groups of up to
``accuracy`` values are a slice of their own. Approximate percentiles take one scan.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.tables import literal_frame

DEFAULT_ACCURACY = 100_000
#: Half the width of a bracket, in units of the sketch's rank error.
WIDTH = 3.0
#: Brackets of up to so many groups are broadcast; those of more groups are joined by their key.
BROADCAST_GROUPS = 1_000


@dataclass(frozen=True)
class Target:
    """One order statistic to compute.

    name: output column name.
    approx_prob: where in the distribution the target lies (for the sketch).
    position: 0-based fractional rank as a function of the group size n.
    """

    name: str
    approx_prob: float
    position: Callable[[Column], Column]


def percentile_target(name: str, p: float) -> Target:
    """Percentile p by linear interpolation at position p * (n - 1)."""
    return Target(name, p, lambda n: F.lit(float(p)) * (n - 1))


def rank_target(name: str, k: int, approx_prob: float) -> Target:
    """The k-th smallest value (1-based)."""
    return Target(name, approx_prob, lambda n: F.lit(float(k - 1)))


def _present(df: DataFrame, value: str, group_cols: Sequence[str]) -> DataFrame:
    v = F.col(value).cast("double") if dict(df.dtypes)[value] != "bigint" else F.col(value)
    out = df.select(*[F.col(c) for c in group_cols], v.alias("_v")).where(F.col("_v").isNotNull())
    if dict(out.dtypes)["_v"] == "double":
        out = out.where(~F.isnan("_v"))
    return out


def _with_brackets(base: DataFrame, brackets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Give each row the size and the brackets of its group."""
    known = brackets.limit(BROADCAST_GROUPS + 1).collect()
    if len(known) <= BROADCAST_GROUPS:
        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in brackets.schema.fields)
        brackets = F.broadcast(literal_frame(base.sparkSession, [tuple(r) for r in known], schema))
    same = F.lit(True)
    for i, key in enumerate(keys):
        same = same & base[key].eqNullSafe(brackets[f"_g{i}"])
    return base.join(brackets, same).drop(*[f"_g{i}" for i in range(len(keys))])


def order_statistics(df: DataFrame, value: str, targets: Sequence[Target], group_cols: Sequence[str] = (),
                     accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact order statistics of ``value`` per group (NULL and NaN skipped).

    Returns one row per group with the group columns, ``n`` (present values)
    and one double column per target. Groups with no present value are
    absent; with no group columns the single row has n = 0 and NULL targets
    when nothing is present.
    """
    keys = list(group_cols)
    base = _present(df, value, keys)
    ends = [min(max(t.approx_prob + side * WIDTH / accuracy, 0.0), 1.0) for t in targets for side in (-1, 1)]
    sketched = base.groupBy(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(keys)]).agg(
        F.count(F.lit(1)).alias("_n"), F.percentile_approx(F.col("_v").cast("double"), ends, accuracy).alias("_ends"))
    whole = F.col("_n") <= accuracy
    sketched = sketched.select(*[f"_g{i}" for i in range(len(keys))], "_n", *[
        F.when(~whole, F.col("_ends")[2 * i + side]).alias(f"_{name}{i}")
        for i in range(len(targets)) for side, name in enumerate(("low", "high"))])

    # One entry per target whose bracket the value reaches; all values below a bracket share the entry NULL.
    v = F.col("_v").cast("double")
    entries = F.array(*[F.when(F.coalesce(v <= F.col(f"_high{i}"), F.lit(True)), F.struct(
        F.lit(i).alias("target"), F.when(F.coalesce(v >= F.col(f"_low{i}"), F.lit(True)), v).alias("x"))) for i in range(len(targets))])
    sliced = (_with_brackets(base, sketched, keys).select(*keys, "_n", F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("_e"))
              .groupBy(*keys, "_n", "_e.target", "_e.x").agg(F.count(F.lit(1)).alias("_c")))
    upto = Window.partitionBy(*keys, "target").orderBy(F.col("x").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = sliced.withColumn("_cum", F.sum("_c").over(upto))
    columns = []
    for i, t in enumerate(targets):
        at = t.position(F.col("_n"))
        mine = F.col("target") == i
        lower = F.min(F.when(mine & (F.col("_cum") > F.floor(at)), F.col("x")))
        upper = F.min(F.when(mine & (F.col("_cum") > F.ceil(at)), F.col("x")))
        share = F.max(at - F.floor(at))
        columns.append(F.when(share == 0, lower).otherwise(lower + (upper - lower) * share).alias(t.name))
    return walked.groupBy(*keys).agg(F.coalesce(F.max("_n"), F.lit(0)).alias("n"), *columns)


def exact_percentiles(df: DataFrame, value: str, probs: dict[str, float],
                      group_cols: Sequence[str] = (), accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Percentiles by linear interpolation at p * (n - 1), per group."""
    return order_statistics(df, value, [percentile_target(k, p) for k, p in probs.items()], group_cols, accuracy)


def approx_percentiles(df: DataFrame, value: str, probs: dict[str, float],
                       group_cols: Sequence[str] = (), accuracy: int = 10_000) -> DataFrame:
    """One-scan approximate percentiles; each result is an input value whose rank is
    within n / accuracy of p * n. NULL and NaN are skipped."""
    base = _present(df, value, group_cols)
    names = list(probs)
    agg = base.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("_v").cast("double"), [probs[k] for k in names], accuracy).alias("_q"),
    )
    return agg.select(*group_cols, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])
