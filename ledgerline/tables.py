"""Locating the raw tables: one Parquet file or folder per table under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


#: Rows that a task groups or sorts at a time where nearly every row is a group of its own.
ROWS_PER_TASK = 500_000


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def require_columns(df: DataFrame, columns) -> DataFrame:
    """Fail with the sorted list of missing columns before any job runs."""
    missing = sorted(set(columns) - set(df.columns))
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with rows of equal ``keys`` together, in partitions of about ROWS_PER_TASK rows.

    Grouping by these keys then needs no further exchange, and what a task holds does not grow with the table.
    """
    from pyspark.sql import functions as F

    return df.repartition(max(1, -(-df.count() // ROWS_PER_TASK)), *[F.col(f"`{key}`") for key in keys])


def literal_frame(spark: SparkSession, rows, schema: str) -> DataFrame:
    """A small DataFrame of literal rows built inside the JVM (no Python workers).

    ``schema`` is a DDL string such as ``"a int, b string"``; use only for
    bounded results such as per-group statistics or one-row reports.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import _parse_datatype_string

    st = _parse_datatype_string(schema)
    fields = [(f.name, f.dataType.simpleString()) for f in st.fields]
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(t).alias(n) for n, t in fields])
    structs = []
    for row in rows:
        vals = []
        for (name, t), v in zip(fields, row):
            if isinstance(v, (list, tuple)) and t.startswith("array"):
                inner = t[len("array<"):-1]
                col = F.array(*[F.lit(x).cast(inner) for x in v]) if v else F.array().cast(t)
            else:
                col = F.lit(v).cast(t)
            vals.append(col.alias(name))
        structs.append(F.struct(*vals))
    return spark.range(1).select(F.inline(F.array(*structs)))
