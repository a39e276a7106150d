"""Small helpers that the corpus operators share: saved intermediates and gapless numbering."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from ledgerline.session import fresh_dir
from ledgerline.workers import ship_package


#: Makes Spark remove the shuffle files of a query when it ends, not when the driver next collects garbage.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _written(df: DataFrame, purpose: str) -> str:
    """Write ``df`` to a new folder and free the disk of what was shuffled for it."""
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, purpose)
    before = spark.conf.get(REMOVE_SHUFFLES, "false")
    spark.conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(REMOVE_SHUFFLES, before)
    return path


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, so that later steps
    neither repeat its work nor lose it with an executor."""
    return df.sparkSession.read.schema(df.schema).parquet(_written(df, purpose))


class Intermediates:
    """Tables that one job saves for its later steps and removes once these are done. It removes no others."""

    def __init__(self) -> None:
        self._saved: list[tuple[DataFrame, str]] = []

    def saved(self, df: DataFrame, purpose: str) -> DataFrame:
        path = _written(df, purpose)
        table = df.sparkSession.read.schema(df.schema).parquet(path)
        self._saved.append((table, path))
        return table

    def keep_only(self, *tables: DataFrame) -> None:
        """Remove all tables saved so far but ``tables``. What is still to be computed may read no others."""
        for table, path in self._saved:
            if not any(table is t for t in tables):
                context = table.sparkSession.sparkContext
                folder = context._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        self._saved = [(table, path) for table, path in self._saved if any(table is t for t in tables)]


def spread(rows: int) -> int:
    """Bands that share out ``rows`` rows of one group: about the square root, so that
    neither a band nor the list of bands becomes large."""
    return max(1, round(rows ** 0.5 / 4))


def number_within(df: DataFrame, group: str, band: Column, order: list, name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in the order of ``band`` and then ``order``.

    Only a band's rows meet in one task; the bands' row counts give each band its
    first number. ``group`` may be null. Rows that tie in ``order`` take their
    numbers in any order.
    """
    banded = df.withColumn("_band", band)
    before = Window.partitionBy(group).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    starts = (banded.groupBy(group, "_band").count()
              .select(F.col(group).alias("_group"), F.col("_band").alias("_start_band"),
                      F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    inside = F.row_number().over(Window.partitionBy(group, "_band").orderBy(*order)) - 1
    return (banded.withColumn("_inside", inside)
            .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_band") == F.col("_start_band")))
            .withColumn(name, F.col("_start") + F.col("_inside"))
            .drop("_band", "_group", "_start_band", "_start", "_inside"))


def map_batches(df: DataFrame, function: Callable[[Iterator[dict]], Iterator[dict]], schema: str, most_rows: int = 1 << 30) -> DataFrame:
    """Run ``function`` over the batches of each partition.

    It gets and gives batches as {column: values}; ``schema`` describes what it gives. Batches have ``most_rows`` rows at most.
    The package's functions are sent to the executors by value.
    """
    ship_package()
    fields = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(b.slice(at, most_rows).to_pydict() for b in batches for at in range(0, b.num_rows or 1, most_rows)):
            yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in fields], schema=fields)

    return df.mapInArrow(run, schema)


def columns_of(rows: list[tuple], names: list[str]) -> dict:
    """Rows as {column: values}."""
    return dict(zip(names, zip(*rows))) if rows else {n: [] for n in names}
