"""Grouped summaries, contingency tables, rankings and top-k."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_aggregated(df: DataFrame, *order) -> DataFrame:
    """Sort an aggregated result whose size is bounded by its key cardinalities.

    The result alone moves to one partition, which saves the sampling job of a
    range partitioning; the aggregation before it stays distributed. Use only on
    aggregated or otherwise bounded results, never on row-level tables.
    """
    return df.repartition(1).sortWithinPartitions(*order)


def summary_order(keys: Sequence[str]) -> list[Column]:
    """Total descending, then keys ascending with NULLs last."""
    return [F.col("total").desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def group_summary(df: DataFrame, keys: Sequence[str], value: str = "amount") -> DataFrame:
    """total, mean and count of present values per group; NULL keys form their own groups.

    The mean is total / count, so the three columns stay consistent.
    """
    agg = df.groupBy(*keys).agg(
        F.sum(F.col(value)).cast("double").alias("total"),
        F.count(F.col(value)).alias("count"),
    )
    return agg.select(*keys, "total", (F.col("total") / F.col("count")).alias("mean"), "count")


def range_group_summary(df: DataFrame, keys: Sequence[str], lo: float, hi: float,
                        value: str = "amount") -> DataFrame:
    """group_summary over rows whose value is present and inside [lo, hi] (bound literals)."""
    c = F.col(value)
    kept = df.where(c.isNotNull() & ~F.isnan(c) & c.between(F.lit(float(lo)), F.lit(float(hi))))
    return group_summary(kept, keys, value)


def crosstab_long(df: DataFrame, row_key: str, col_key: str) -> DataFrame:
    """Counts of every (row, col) pair in R x C, empty cells as 0; NULL keys dropped.

    The rows are counted once; every distinct row key then meets every distinct
    column key, which is the size of the result.
    """
    clean = df.where(F.col(row_key).isNotNull() & F.col(col_key).isNotNull())
    observed = clean.groupBy(row_key, col_key).agg(F.count(F.lit(1)).alias("count"))
    grid = observed.select(row_key).distinct().crossJoin(observed.select(col_key).distinct())
    return (grid.join(observed, [row_key, col_key], "left")
            .select(row_key, col_key, F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def top_by(df: DataFrame, order: Sequence[Column], limit: int, rank_name: str = "rank") -> DataFrame:
    """The first ``limit`` rows in ``order`` with ranks 1..limit (a TakeOrderedAndProject)."""
    if limit < 0:
        raise ValueError("limit must not be negative")
    if limit == 0:
        return df.limit(0).withColumn(rank_name, F.lit(0)).select(rank_name, *df.columns)
    top = df.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return top.withColumn(rank_name, F.row_number().over(w)).select(rank_name, *df.columns)


def most_common(df: DataFrame, key: str, order_key: Column, count_name: str = "records") -> DataFrame:
    """Keys ranked by count descending, ties by first occurrence in ``order_key`` order.

    The ranking runs over the aggregated keys (one row per key), never over the rows.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name), F.min(order_key).alias("_first"))
    w = Window.orderBy(F.col(count_name).desc(), F.col("_first").asc())
    return per_key.select(F.row_number().over(w).alias("rank"), key, count_name)
