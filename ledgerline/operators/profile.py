"""Data-quality profiles: schema, missing values, numeric description, duplicates."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.tables import dealt, literal_frame

from ledgerline.operators.quantiles import exact_percentiles


def _missing(df: DataFrame, c: str) -> Column:
    t = dict(df.dtypes)[c]
    col = F.col(f"`{c}`")
    if t in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: ordinal, name, type, rows, non-missing and missing counts.

    Missing means NULL, and NaN for floating columns. All columns are counted
    in a single aggregate, then unpivoted into long form.
    """
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(cols)])
    types = dict(df.dtypes)
    entries = F.array(*[
        F.struct(F.lit(i + 1).alias("ordinal"), F.lit(c).alias("column_name"),
                 F.lit(types[c]).alias("data_type"), F.col(f"_m{i}").alias("missing"))
        for i, c in enumerate(cols)
    ])
    long = agg.select(F.col("_rows").alias("rows"), F.inline(entries))
    return long.select("ordinal", "column_name", "data_type", "rows",
                       (F.col("rows") - F.col("missing")).alias("non_missing"), "missing")


def unpivot_numeric(df: DataFrame, columns: Sequence[str], name: str = "column_name",
                    value: str = "v") -> DataFrame:
    """Long form (column name, value as double) of present numeric values, NULL and NaN skipped."""
    entries = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns])
    long = df.select(F.inline(entries))
    return long.where(F.col(value).isNotNull() & ~F.isnan(value))


def numeric_describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column (NULL/NaN skipped).

    The columns are unpivoted once, so moments take one scan and the exact
    quartiles three, whatever the number of columns.
    """
    long = unpivot_numeric(df, columns)
    moments = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    quart = exact_percentiles(long, "v", {"p25": 0.25, "p50": 0.5, "p75": 0.75}, ["column_name"]).drop("n")
    names = literal_frame(df.sparkSession, [(c,) for c in columns], "column_name string")
    out = names.join(moments, "column_name", "left").join(quart, "column_name", "left")
    return out.select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "p25", "p50", "p75", "max")


def duplicate_count(df: DataFrame, id_col: str | None = None) -> DataFrame:
    """rows, distinct whole rows, repeats after the first copy, and ids on more than one row.

    Whole rows compare with NULL equal to NULL and NaN equal to NaN (Spark's
    grouping semantics); nothing is removed. As most rows are distinct, they are
    dealt out before they are grouped; only the scalar counts reach the driver.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    per_row = dealt(df, *df.columns).groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    r = per_row.agg(F.sum("_c").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).first()
    rows, distinct = int(r["rows"] or 0), int(r["distinct_rows"] or 0)
    spark = df.sparkSession
    if id_col is None:
        return literal_frame(spark, [(rows, distinct, rows - distinct)],
                                     "rows bigint, distinct_rows bigint, duplicate_rows bigint")
    rep = (dealt(df.select(F.col(f"`{id_col}`")), id_col).groupBy(id_col).agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1)
           .agg(F.count(F.lit(1)).alias("n")).first()["n"])
    return literal_frame(spark, [(rows, distinct, rows - distinct, int(rep))],
                                 "rows bigint, distinct_rows bigint, duplicate_rows bigint, repeated_order_ids bigint")


def negative_zero_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: values < 0 and values = 0 (-0.0 counts as zero; NULL and NaN in neither)."""
    agg = df.agg(*[x for c in columns for x in (
        F.count_if(F.col(c) < 0).alias(f"_n_{c}"), F.count_if(F.col(c) == 0).alias(f"_z_{c}"))])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{c}").alias("negative"),
                                 F.col(f"_z_{c}").alias("zero")) for c in columns])
    return agg.select(F.inline(entries))
