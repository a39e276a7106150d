"""Stream sources and exactly-once table helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from ledgerline.tables import literal_frame, table_path

#: Column that tells a bucket's rows from its marker.
PRESENT = "_present"


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None,
                 path: str | None = None) -> DataFrame:
    """Stream the files of table ``name`` (a single file or a folder of files)."""
    src = path or table_path(base_dir, name)
    schema = spark.read.parquet(src).schema
    parent, leaf = src.rstrip("/").rsplit("/", 1)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{parent}/{{{leaf}}}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers of ``root/v=<n>`` folders that finished writing (have _SUCCESS)."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> int | None:
    vs = committed_versions(spark, root)
    return vs[-1] if vs else None


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{root}/v={version}")


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write state version ``version``; a replay of the same batch rewrites the same folder."""
    df.write.mode("overwrite").parquet(f"{root}/v={version}")


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.hash(key), F.lit(buckets))


def touched_buckets(batch: DataFrame, key: str, buckets: int) -> list[int]:
    """The buckets that the rows of ``batch`` fall into (at most ``buckets`` numbers)."""
    return sorted(r[0] for r in batch.select(bucket_of(key, buckets)).distinct().collect())


class BucketedTable:
    """A table split by a hash of ``key``, of which a batch rewrites only the buckets that it touches.

    Batch n writes its buckets to ``v=<n>``, a folder that counts once it is
    complete; a bucket's rows are those of the newest such folder. A batch that
    runs again reads the versions before its own and writes the same folder, so
    it changes nothing. ``buckets`` must stay the same for the life of a table;
    replaced folders stay on disk.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, schema: str | StructType, buckets: int):
        self.spark, self.root, self.key, self.buckets = spark, root, key, buckets
        self.empty = spark.createDataFrame([], schema)

    def _folders(self, before: int | None) -> dict[int, str]:
        """The newest complete folder of each bucket."""
        newest = {}
        for version in committed_versions(self.spark, self.root):
            if before is None or version < before:
                fs, path = _fs(self.spark, f"{self.root}/v={version}")
                for status in fs.listStatus(path):
                    name = status.getPath().getName()
                    if name.startswith("bucket="):
                        newest[int(name.removeprefix("bucket="))] = f"{self.root}/v={version}/{name}"
        return newest

    def read(self, only: list[int] | None = None, before: int | None = None) -> DataFrame:
        """The rows of all buckets, or of those in ``only``, as they were before version ``before``."""
        paths = [p for b, p in self._folders(before).items() if only is None or b in only]
        if not paths:
            return self.empty
        stored = StructType([*self.empty.schema, StructField(PRESENT, BooleanType())])
        return self.spark.read.schema(stored).parquet(*paths).where(PRESENT).select(*self.empty.columns)

    def write(self, rows: DataFrame, touched: list[int], version: int) -> None:
        """Replace the buckets ``touched`` by ``rows``. A marker row keeps the folder of a bucket that is now empty."""
        rows = rows.select(*self.empty.columns, F.lit(True).alias(PRESENT), bucket_of(self.key, self.buckets).alias("bucket"))
        markers = literal_frame(self.spark, [(False, b) for b in touched], f"{PRESENT} boolean, bucket int")
        (rows.unionByName(markers, allowMissingColumns=True).hint("rebalance", "bucket")  # large buckets go to several tasks
         .write.partitionBy("bucket").mode("overwrite").parquet(f"{self.root}/v={version}"))


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"
