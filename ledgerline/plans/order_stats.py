"""Statistics and the amount model over outlier-free orders.

All jobs start from the kept rows of the IQR filter. Distributions and tests
are distributed aggregates; the ridge model's preprocessing is fitted on the
training rows of an exact, seeded split and saved with the model.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.backtest import ridge_backtest
from ledgerline.operators.model_store import find_model, input_version, list_model, model_key
from ledgerline.operators.models import (Preprocessing, compare_predictions, fit_preprocessing, fit_ridge,
                                         preprocessing_report, regression_metrics, ridge_terms)
from ledgerline.operators.quantiles import approx_percentiles
from ledgerline.operators.sampling import exact_split
from ledgerline.operators.stats import (box_stats, chi_square_test, correlation_matrix, histogram, kde,
                                        pairwise_welch, welch_t_test)
from ledgerline.plans.orders import clean_orders, clean_with_month
from ledgerline.session import fresh_dir
from ledgerline.sources.orders import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, ORDER_COLUMNS, ROW_KEYS, read_orders
from ledgerline.sources.sinks import write_csv, write_json
from ledgerline.tables import literal_frame, read_table

MODEL_NUMERIC = ("quantity", "unit_price", "customer_age")
MODEL_CATEGORICAL = CATEGORICAL_COLUMNS
LABEL = "amount"
FIRST_REGION, SECOND_REGION = "서울", "부산"
TEST_SHARE = 0.2
SEED = 42
FEWEST_ROWS = 20


def _clean(spark: SparkSession, base_dir: str, with_row_key: bool = False) -> DataFrame:
    return clean_orders(spark, base_dir, with_row_key=with_row_key).clean


# -- distributions --------------------------------------------------------

def amount_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return histogram(_clean(spark, base_dir), LABEL, 50)


def amount_kde(spark: SparkSession, base_dir: str) -> DataFrame:
    return kde(_clean(spark, base_dir), LABEL, 200, 50)


def region_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return box_stats(_clean(spark, base_dir), "region", LABEL)


def numeric_correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return correlation_matrix(_clean(spark, base_dir), NUMERIC_COLUMNS)


def region_approx_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-region median and p90 in one scan (rank error <= n / 10,000 per region)."""
    clean = _clean(spark, base_dir).where(F.col("region").isNotNull())
    return approx_percentiles(clean, LABEL, {"median": 0.5, "p90": 0.9}, ["region"])


# -- tests ----------------------------------------------------------------

def region_welch_t_test(spark: SparkSession, base_dir: str) -> DataFrame:
    return welch_t_test(_clean(spark, base_dir), "region", FIRST_REGION, SECOND_REGION, LABEL)


def region_pair_welch_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    return pairwise_welch(_clean(spark, base_dir), "region", LABEL)


def region_category_chi_square(spark: SparkSession, base_dir: str) -> DataFrame:
    return chi_square_test(_clean(spark, base_dir), "region", "category")


# -- the amount model -----------------------------------------------------

def split_clean(spark: SparkSession, base_dir: str, test_share: float = TEST_SHARE, seed: int = SEED) -> DataFrame:
    """Clean rows with ``is_test``; exactly ceil(share * n) test rows; keeps ROW_KEYS."""
    return exact_split(_clean(spark, base_dir, with_row_key=True), ROW_KEYS, test_share, seed, min_rows=FEWEST_ROWS)


def orders_train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return split_clean(spark, base_dir).select(*ORDER_COLUMNS, "is_test")


def preprocessing_fit_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    p = fit_preprocessing(_clean(spark, base_dir), MODEL_NUMERIC, MODEL_CATEGORICAL)
    return preprocessing_report(p, spark)


@dataclass
class AmountModel:
    """The saved split of the clean orders, with preprocessing and ridge pipeline fitted on its training rows."""

    train: DataFrame
    test: DataFrame
    prep: Preprocessing
    model: PipelineModel


def amount_model(spark: SparkSession, base_dir: str, alpha: float = 1.0, test_share: float = TEST_SHARE, seed: int = SEED) -> AmountModel:
    """The amount model of these orders and parameters, loaded from the model store or else fitted and saved there."""
    parameters = {"alpha": alpha, "test_share": test_share, "seed": seed, "features": [*MODEL_NUMERIC, *MODEL_CATEGORICAL]}
    key = model_key("amount", input_version(read_table(spark, base_dir, "retail_orders")), parameters)
    saved = find_model(spark, key)
    if saved is None:
        saved = {"model": fresh_dir(spark, "amount_model"), "split": fresh_dir(spark, "amount_split")}
        split_clean(spark, base_dir, test_share, seed).select(*ORDER_COLUMNS, "is_test").write.parquet(saved["split"])
        train = spark.read.parquet(saved["split"]).where(~F.col("is_test"))
        prep = fit_preprocessing(train, MODEL_NUMERIC, MODEL_CATEGORICAL)
        fit_ridge(train, LABEL, prep, alpha).save(saved["model"])
        saved["preprocessing"] = asdict(prep)
        list_model(spark, key, "amount", saved)
    split = spark.read.parquet(saved["split"])
    return AmountModel(split.where(~F.col("is_test")), split.where(F.col("is_test")), Preprocessing(**saved["preprocessing"]),
                       PipelineModel.load(saved["model"]))


def ridge_amount_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients of the ridge model; preprocessing and model are saved as one artifact."""
    m = amount_model(spark, base_dir)
    return ridge_terms(m.model, m.prep, spark)


def ridge_batch_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean row scored by the saved model."""
    scored = amount_model(spark, base_dir).model.transform(_clean(spark, base_dir))
    return scored.select("order_id", "loaded_at", "amount", "prediction")


def ridge_holdout_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test-set R^2, MAE and RMSE with split sizes; written as CSV and JSON."""
    m = amount_model(spark, base_dir)
    scored = m.model.transform(m.test)
    met = regression_metrics(scored, LABEL)
    if not met["r2"] > 0:
        raise AssertionError(f"model is no better than the mean: r2={met['r2']}")
    out = literal_frame(spark, [(m.train.count(), m.test.count(), met["r2"], met["mae"], met["rmse"])],
                        "train_rows bigint, test_rows bigint, r2 double, mae double, rmse double")
    write_csv(out, fresh_dir(spark, "ridge_metrics_csv"))
    write_json(out, fresh_dir(spark, "ridge_metrics_json"))
    return out


def ridge_model_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the model once more, load it and score the test rows with both; fail on any difference."""
    m = amount_model(spark, base_dir)
    path = fresh_dir(spark, "amount_model_copy")
    m.model.save(path)
    cmp = compare_predictions(m.model, PipelineModel.load(path), m.test)
    if not cmp["equal"]:
        raise AssertionError(f"reloaded model predicts differently: {cmp}")
    return literal_frame(spark, [(cmp["rows"], cmp["max_abs_diff"], cmp["equal"])],
                         "scored_rows bigint, max_abs_diff double, equal boolean")


def clean_amount_model(spark: SparkSession, base_dir: str, alpha: float = 1.0) -> PipelineModel:
    """The amount model fitted on all clean orders, preprocessing included; loaded from the model store if a run has saved it."""
    parameters = {"alpha": alpha, "features": [*MODEL_NUMERIC, *MODEL_CATEGORICAL]}
    key = model_key("clean_amount", input_version(read_table(spark, base_dir, "retail_orders")), parameters)
    saved = find_model(spark, key)
    if saved is None:
        clean = _clean(spark, base_dir)
        if clean.limit(FEWEST_ROWS).count() < FEWEST_ROWS:
            raise ValueError(f"fewer than {FEWEST_ROWS} clean orders to fit the amount model on")
        saved = {"model": fresh_dir(spark, "clean_amount_model")}
        fit_ridge(clean, LABEL, fit_preprocessing(clean, MODEL_NUMERIC, MODEL_CATEGORICAL), alpha).save(saved["model"])
        list_model(spark, key, "clean_amount", saved)
    return PipelineModel.load(saved["model"])


def orders_missing_amount_estimates(spark: SparkSession, base_dir: str) -> DataFrame:
    """An estimate for each order row without an amount, to show how much the sales reports leave out."""
    missing = read_orders(spark, base_dir).where("amount is null or isnan(amount)")
    scored = clean_amount_model(spark, base_dir).transform(missing)
    return scored.select("order_id", "loaded_at", "order_date", "region", "category", F.col("prediction").alias("estimate"))


def ridge_monthly_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error of the amount model in each month when fitted on all earlier months: how it would have done in use."""
    return ridge_backtest(clean_with_month(_clean(spark, base_dir)), "month", LABEL, MODEL_NUMERIC, MODEL_CATEGORICAL)


def order_stats_model_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole statistics workflow; returns one row per reported figure.

    Clean rows are persisted once and feed the distributions, monthly totals,
    correlations, both tests and the ridge model (saved, reloaded, compared).
    """
    clean = _clean(spark, base_dir).persist()
    if clean.isEmpty():
        raise ValueError("outlier removal kept no rows")
    rows = []
    hist = histogram(clean, LABEL, 50).collect()
    rows.append(("histogram", "bins", float(len(hist)), None))
    dens = kde(clean, LABEL).agg(F.max("density").alias("m")).first()["m"]
    rows.append(("kde", "max_density", float(dens), None))
    months = (clean_with_month(clean).groupBy("month").agg(F.sum(LABEL).alias("t")).orderBy("month").collect())
    for r in months:
        rows.append(("monthly_total", r["month"], float(r["t"]), None))
    for r in correlation_matrix(clean, NUMERIC_COLUMNS).where(F.col("col_a") < F.col("col_b")).collect():
        rows.append(("correlation", f"{r['col_a']}~{r['col_b']}", r["corr"], None))
    t = welch_t_test(clean, "region", FIRST_REGION, SECOND_REGION, LABEL).first()
    rows += [("welch", "t", t["t"], None), ("welch", "p_value", t["p_value"], None)]
    chi = chi_square_test(clean, "region", "category").first()
    rows += [("chi_square", "statistic", chi["statistic"], None), ("chi_square", "p_value", chi["p_value"], None)]
    clean.unpersist()
    m, path = amount_model(spark, base_dir), fresh_dir(spark, "amount_model_copy")
    m.model.save(path)
    cmp = compare_predictions(m.model, PipelineModel.load(path), m.test)
    if not cmp["equal"]:
        raise AssertionError("reloaded model predicts differently")
    met = regression_metrics(m.model.transform(m.test), LABEL)
    rows += [("ridge", k, float(v), None) for k, v in met.items()]
    rows.append(("ridge", "model_path", None, path))
    report = literal_frame(spark, rows, "section string, item string, value double, text string")
    write_json(report, fresh_dir(spark, "order_stats_report"))
    return report
