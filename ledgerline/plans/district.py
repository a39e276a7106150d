"""Jobs over the quarterly district sales files (district_files)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import utrim
from ledgerline.operators.models import fit_and_score_forest, fit_preprocessing, regression_metrics
from ledgerline.operators.sampling import exact_split
from ledgerline.session import fresh_dir
from ledgerline.sources.district import (NUMERIC_COLUMNS, SELECTED_COLUMNS, decode_district_files, intake_district_files,
                                         detect_file_encodings)
from ledgerline.sources.sinks import write_csv, write_json
from ledgerline.tables import literal_frame, read_table

TARGET = "당월_매출_금액"
SERVICE = "서비스_업종_코드_명"
DISTRICT_TYPE = "상권_구분_코드_명"
AGE_BANDS = (("10", "연령대_10_매출_금액"), ("20", "연령대_20_매출_금액"), ("30", "연령대_30_매출_금액"))
TOP_SERVICES = 10
NUM_TREES, MAX_DEPTH, MIN_LEAF, SEED = 50, 18, 2, 42


def _files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "district_files")


def district_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded rows of every file with a detected encoding (file_id, row_no, ten columns)."""
    return decode_district_files(_files(spark, base_dir))


def district_encoding_detect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encoding per file; files without one are written to a quarantine folder."""
    enc = detect_file_encodings(_files(spark, base_dir)).persist()
    bad = enc.where(F.col("encoding").isNull()).select("file_id")
    write_json(_files(spark, base_dir).select("file_id", "path").join(bad, "file_id", "left_semi"),
               fresh_dir(spark, "district_quarantine"))
    return enc


def district_file_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fate of every district file, so that none is lost unnoticed."""
    return intake_district_files(_files(spark, base_dir))


def quality_report(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Shape, duplicates, missing, negative and zero counts of the decoded ``rows``, long form."""
    intake = intake_district_files(files)
    ten = rows.select(*[F.col(f"`{c}`") for c in SELECTED_COLUMNS])
    decoded = F.col("status").isin("decoded", "no_rows")
    counted = intake.agg(F.count_if(decoded).alias("ok"), F.count_if(~decoded).alias("bad")).first()
    agg = ten.agg(F.count(F.lit(1)).alias("rows"),
                  *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"m{i}") for i, c in enumerate(SELECTED_COLUMNS)],
                  *[F.count_if(F.col(f"`{c}`") < 0).alias(f"n{i}") for i, c in enumerate(NUMERIC_COLUMNS)],
                  *[F.count_if(F.col(f"`{c}`") == 0).alias(f"z{i}") for i, c in enumerate(NUMERIC_COLUMNS)]).first()
    distinct = ten.groupBy(*[F.col(f"`{c}`") for c in SELECTED_COLUMNS]).count().count()
    out = [("rows", None, agg["rows"]), ("columns", None, len(SELECTED_COLUMNS)), ("files", None, counted["ok"]),
           ("undecodable_files", None, counted["bad"]), ("duplicate_rows", None, agg["rows"] - distinct)]
    out += [("missing", c, agg[f"m{i}"]) for i, c in enumerate(SELECTED_COLUMNS)]
    out += [("negative", c, agg[f"n{i}"]) for i, c in enumerate(NUMERIC_COLUMNS)]
    out += [("zero", c, agg[f"z{i}"]) for i, c in enumerate(NUMERIC_COLUMNS)]
    return literal_frame(rows.sparkSession, out, "metric string, column_name string, value bigint")


def district_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality figures of all files; written as JSON."""
    report = quality_report(_files(spark, base_dir), district_rows(spark, base_dir).persist())
    write_json(report, fresh_dir(spark, "district_quality"))
    return report


def top_services(rows: DataFrame, n: int = TOP_SERVICES) -> DataFrame:
    """The ``n`` services with the largest monthly sales; fails when there is none."""
    rows = rows.where(F.col(f"`{SERVICE}`").isNotNull() & F.col(f"`{TARGET}`").isNotNull())
    per = rows.groupBy(utrim(F.col(f"`{SERVICE}`")).alias("service")).agg(
        F.sum(F.col(f"`{TARGET}`")).cast("double").alias("total"))
    order = [F.col("total").desc(), F.col("service").asc()]
    top = per.orderBy(*order).limit(n).persist()
    if top.isEmpty():
        raise ValueError("no district rows with a service and monthly sales")
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "service", "total")


def district_top_services(spark: SparkSession, base_dir: str, n: int = TOP_SERVICES) -> DataFrame:
    return top_services(district_rows(spark, base_dir), n)


def district_service_quarter_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly sales per service and quarter; the quarter is the folder that holds the file (NULL if it names none)."""
    quarter = F.regexp_extract("path", r"(?:^|/)([0-9]{4}[1-4])/[^/]*\z", 1)
    files = _files(spark, base_dir).select("file_id", F.when(quarter != "", quarter).alias("quarter"))
    service, sales = F.col(f"`{SERVICE}`"), F.col(f"`{TARGET}`")
    rows = district_rows(spark, base_dir).where(service.isNotNull() & sales.isNotNull()).select("file_id", service.alias("service"), sales.alias("sales"))
    return (rows.join(files, "file_id").groupBy("quarter", "service")
            .agg(F.sum("sales").alias("total"), F.count(F.lit(1)).alias("rows")))


def age_band_totals(rows: DataFrame) -> DataFrame:
    """Total sales per age band; fails when a band has no values."""
    agg = rows.agg(*[x for band, c in AGE_BANDS for x in (F.sum(F.col(f"`{c}`")).alias(f"t{band}"),
                                                           F.count(F.col(f"`{c}`")).alias(f"n{band}"))]).first()
    for band, _ in AGE_BANDS:
        if agg[f"n{band}"] == 0:
            raise ValueError(f"age band {band} has no values")
    return literal_frame(rows.sparkSession, [(band, float(agg[f"t{band}"])) for band, _ in AGE_BANDS],
                         "band string, total double")


def district_age_band_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return age_band_totals(district_rows(spark, base_dir))


class DistrictModel:
    """Split, fitted preprocessing and trees; saved, reloaded and compared on the test rows, which are scored."""

    def __init__(self, rows: DataFrame):
        spark = rows.sparkSession
        rows = rows.where(F.col(f"`{TARGET}`").isNotNull()).withColumn("_row_key", F.struct("file_id", "row_no"))
        split = exact_split(rows, "_row_key", 0.2, SEED, min_rows=30).persist()
        self.train, self.test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
        prep = fit_preprocessing(self.train, [c for _, c in AGE_BANDS], [DISTRICT_TYPE],
                                 scale=False, fill_mode="constant", constant="missing")
        root = fresh_dir(spark, "district_model")
        self.scored, self.reload = fit_and_score_forest(self.train, self.test.drop("_row_key"), TARGET, prep, root,
                                                        NUM_TREES, MAX_DEPTH, MIN_LEAF, SEED)
        write_json(literal_frame(spark, [tuple(self.reload.values())], "rows bigint, max_abs_diff double, equal boolean"),
                   f"{root}/reload_check")


def district_tree_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test predictions of the tree ensemble; how the reloaded model compares is written beside it."""
    m = DistrictModel(district_rows(spark, base_dir))
    return m.scored.select("file_id", "row_no", F.col(f"`{TARGET}`").alias("actual"), F.col("prediction").alias("predicted"))


def tree_metrics(rows: DataFrame) -> DataFrame:
    """Sizes of the split, errors on the test rows and whether the reloaded model predicts the same."""
    m = DistrictModel(rows)
    met = regression_metrics(m.scored, TARGET)
    return literal_frame(
        rows.sparkSession, [(m.train.count(), m.test.count(), met["r2"], met["mae"], met["rmse"], m.reload["equal"])],
        "train_rows bigint, test_rows bigint, r2 double, mae double, rmse double, reload_equal boolean")


def district_tree_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    out = tree_metrics(district_rows(spark, base_dir))
    write_csv(out, fresh_dir(spark, "district_metrics_csv"))
    write_json(out, fresh_dir(spark, "district_metrics_json"))
    return out


def district_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole district workflow over rows decoded once; one row per reported figure."""
    rows = district_rows(spark, base_dir).persist()

    def section(name: str, df: DataFrame, item: Column, value: Column, text: Column) -> DataFrame:
        return df.select(F.lit(name).alias("section"), item.cast("string").alias("item"),
                         value.cast("double").alias("value"), text.cast("string").alias("text"))

    none, metrics = F.lit(None), tree_metrics(rows)
    figures = F.inline(F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value"))
                                 for c in metrics.columns]))
    parts = [
        section("encoding", district_encoding_detect(spark, base_dir), F.col("file_id"), none, F.col("encoding")),
        section("quality", quality_report(_files(spark, base_dir), rows),
                F.concat("metric", F.lit(":"), F.coalesce("column_name", F.lit(""))), F.col("value"), none),
        section("top_service", top_services(rows), F.col("rank"), F.col("total"), F.col("service")),
        section("age_band", age_band_totals(rows), F.col("band"), F.col("total"), none),
        section("tree_model", metrics.select(figures), F.col("item"), F.col("value"), none),
    ]
    return reduce(DataFrame.unionByName, parts)
