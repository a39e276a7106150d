import math

from pyspark.sql import functions as F

from ledgerline.operators.sampling import exact_split, seeded_sample


def _rows(spark, n):
    df = spark.range(n).select(F.col("id"), (F.col("id") % 7).alias("v"))
    return df.withColumn("_key", F.struct(F.col("id").alias("row")))


def test_split_is_exact_and_partition_independent(spark):
    df = _rows(spark, 1003)
    a = exact_split(df, "_key", 0.2)
    assert a.where("is_test").count() == math.ceil(0.2 * 1003)
    b = exact_split(df.repartition(5), "_key", 0.2)
    ids_a = {r["id"] for r in a.where("is_test").collect()}
    ids_b = {r["id"] for r in b.where("is_test").collect()}
    assert ids_a == ids_b


def test_sample_size_and_bounds(spark):
    df = _rows(spark, 500)
    assert seeded_sample(df, "_key", 120).count() == 120
    assert seeded_sample(df, "_key", 900).count() == 500
    try:
        seeded_sample(df, "_key", 10)
        raise AssertionError("small sample accepted")
    except ValueError:
        pass


def test_copies_are_split_only_at_the_limit_and_whatever_the_layout(spark, scratch):
    rows = spark.range(900).select((F.col("id") % 3 * (F.col("id") % 2)).alias("v"), F.lit("x").alias("w"))  # few contents, many copies

    def chosen(name, parts):
        rows.repartition(parts, F.rand(parts)).write.parquet(f"{scratch}/{name}")
        place = F.struct("_metadata.file_path", "_metadata.row_index")
        df = spark.read.parquet(f"{scratch}/{name}").select("v", F.xxhash64("v", "w").alias("content"), place.alias("place"))
        split = exact_split(df, ["content", "place"], 0.31)
        return sorted(r["v"] for r in split.where("is_test").collect()), split

    first, split = chosen("one", 3)
    assert len(first) == 279 and first == chosen("two", 7)[0]
    assert "Window" not in split._jdf.queryExecution().toString()
