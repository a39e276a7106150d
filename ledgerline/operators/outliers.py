"""Interquartile-range outlier fences, filtering and accounting."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.tables import literal_frame

from ledgerline.operators.quantiles import DEFAULT_ACCURACY, exact_percentiles

FENCE_FACTOR = 1.5


@dataclass(frozen=True)
class Fences:
    q1: float
    q3: float
    iqr: float
    lower: float
    upper: float

    def as_row(self) -> tuple:
        return (self.q1, self.q3, self.iqr, self.lower, self.upper)


def iqr_fences(df: DataFrame, value: str = "amount", factor: float = FENCE_FACTOR,
               accuracy: int = DEFAULT_ACCURACY) -> Fences:
    """Exact interpolated Q1/Q3 of the present values and the 1.5 IQR fences.

    Fails when no value is present or when IQR <= 0. The quartiles are the only
    result that reaches the driver.
    """
    row = exact_percentiles(df, value, {"q1": 0.25, "q3": 0.75}, accuracy=accuracy).first()
    return fences_from(row and row["q1"], row and row["q3"], factor)


def fences_from(q1: float | None, q3: float | None, factor: float = FENCE_FACTOR) -> Fences:
    """The fences around known quartiles, with the same failures."""
    if q1 is None or q3 is None:
        raise ValueError("no numeric values to fence")
    iqr = q3 - q1
    if iqr <= 0:
        raise ValueError(f"IQR must be positive, got {iqr}")
    return Fences(q1, q3, iqr, q1 - factor * iqr, q3 + factor * iqr)


def fences_frame(df: DataFrame, fences: Fences) -> DataFrame:
    return literal_frame(df.sparkSession, 
        [fences.as_row()], "q1 double, q3 double, iqr double, lower double, upper double")


def within(value: str, lower: float, upper: float):
    """Present (not NULL, not NaN) and inside [lower, upper]; literals reach the scan."""
    c = F.col(value)
    return c.isNotNull() & ~F.isnan(c) & (c >= F.lit(lower)) & (c <= F.lit(upper))


def iqr_filter(df: DataFrame, fences: Fences, value: str = "amount") -> DataFrame:
    """Rows whose value lies inside the fences, inclusive; other columns untouched."""
    return df.where(within(value, fences.lower, fences.upper))


def iqr_audit(df: DataFrame, fences: Fences, value: str = "amount") -> DataFrame:
    """rows_before, missing, outliers and kept, in one aggregate."""
    c = F.col(value)
    missing = c.isNull() | F.isnan(c)
    inside = (c >= F.lit(fences.lower)) & (c <= F.lit(fences.upper))
    return df.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(missing).alias("missing"),
        F.count_if(~missing & ~inside).alias("outliers"),
        F.count_if(~missing & inside).alias("kept"),
    )
