import numpy as np
import pytest

from ledgerline.operators.backtest import medians_before, ridge_backtest
from ledgerline.operators.models import fit_preprocessing, fit_ridge, regression_metrics

NUMERIC, CATEGORICAL = ["price", "age"], ["region", "kind"]


def sales(spark):
    """Made-up rows: levels that appear late, missing values, a month of equal amounts and one of few rows."""
    r, rows = np.random.default_rng(5), []
    for month, n in (("2025-01", 12), ("2025-02", 30), ("2025-03", 60), ("2025-05", 25), ("2025-06", 1)):
        for _ in range(n):
            price, age = int(r.integers(1000, 90_000)), None if r.random() < 0.1 else int(r.integers(18, 80))
            region = r.choice(["a", "b", "c'd"] if month > "2025-02" else ["a", "b"]) if r.random() < 0.9 else None
            amount = 7.0 if month == "2025-05" else price * 2.5 + (900 if region == "a" else 0) + float(r.normal(0, 4000))
            rows.append((month, price if r.random() < 0.95 else None, age, None if region is None else str(region), "only", amount))
    return spark.createDataFrame(rows, "month string, price bigint, age bigint, region string, kind string, amount double")


def test_each_month_equals_a_model_of_its_own(spark):
    rows = sales(spark).repartition(5)
    found = {r["month"]: r for r in ridge_backtest(rows, "month", "amount", NUMERIC, CATEGORICAL).collect()}
    assert sorted(found) == ["2025-03", "2025-05", "2025-06"]  # only 12 rows lie before the second month
    for month, row in found.items():
        train, test = rows.where(rows.month < month), rows.where(rows.month == month)
        expected = regression_metrics(fit_ridge(train, "amount", fit_preprocessing(train, NUMERIC, CATEGORICAL)).transform(test), "amount")
        assert (row["train_rows"], row["test_rows"]) == (train.count(), test.count())
        assert (row["mae"], row["rmse"]) == pytest.approx((expected["mae"], expected["rmse"]), rel=1e-6)
        assert row["r2"] == (pytest.approx(expected["r2"], rel=1e-6) if month == "2025-03" else None)


def test_without_earlier_rows_no_month_is_tested(spark):
    assert ridge_backtest(sales(spark).where("month = '2025-01'"), "month", "amount", NUMERIC, CATEGORICAL).count() == 0
    assert ridge_backtest(sales(spark).limit(0), "month", "amount", NUMERIC, CATEGORICAL).count() == 0


def test_medians_of_earlier_months_take_one_pass(spark):
    rows, months = sales(spark).repartition(3), ["2025-02", "2025-03", "2025-06"]
    found = medians_before(rows.selectExpr("month", "double(price) as price", "double(age) as age"), "month", NUMERIC, months)
    for month in months:
        expected = rows.where(rows.month < month).selectExpr("percentile(price, 0.5) as price", "percentile(age, 0.5) as age").first()
        assert found[month] == pytest.approx(expected.asDict())
