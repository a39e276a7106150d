"""File sinks: headed CSV (optionally with a BOM), JSON Lines and Parquet, plus round-trip checks.

Spark writes one part file per partition into the target folder, so the
writers scale with the data; readers take the folder back.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOM = "﻿"
#: A CSV file may hold line breaks in its fields, so one task reads it whole. More rows than this go to further files.
ROWS_PER_CSV_FILE = 500_000


def format_decimals(df: DataFrame, columns: Sequence[str], places: int = 2) -> DataFrame:
    """Render floating columns as fixed-point text with ``places`` decimals (NULL stays NULL)."""
    return df.withColumns({c: F.format_string(f"%.{places}f", F.col(c)) for c in columns})


def write_csv(df: DataFrame, path: str, bom: bool = False, mode: str = "overwrite") -> str:
    """Headed UTF-8 CSV without an index; NULL is an empty field; values are not trimmed.

    With ``bom`` the first header name carries U+FEFF, so every part file starts with a BOM.
    """
    out = df
    if bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    (out.write.mode(mode)
     .option("header", True).option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').option("nullValue", "").option("emptyValue", '""')
     .option("maxRecordsPerFile", ROWS_PER_CSV_FILE)
     .csv(path))
    return path


def read_csv_strings(spark, path: str) -> DataFrame:
    """Read a headed CSV folder back with every column as text."""
    df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .csv(path))
    return df.toDF(*[c.lstrip(BOM) for c in df.columns])


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """JSON Lines, non-ASCII text written as is (not escaped), NULL fields kept."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)
    return path


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    df.write.mode(mode).parquet(path)
    return path


def multiset_mismatch(left: DataFrame, right: DataFrame) -> int:
    """Rows present more often on one side than the other (NULL equals NULL)."""
    return left.exceptAll(right).count() + right.exceptAll(left).count()
