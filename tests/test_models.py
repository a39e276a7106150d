from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel

from ledgerline.operators import models
from ledgerline.operators.models import (compare_predictions, fit_preprocessing, fit_ridge, preprocessing_stages,
                                         ridge_terms)


def _data(spark, n=200):
    rng = np.random.default_rng(42)
    rows = []
    for i in range(n):
        q = int(rng.integers(1, 20))
        p = int(rng.integers(1000, 99999))
        age = None if i % 37 == 0 else int(rng.integers(18, 70))
        region = ["서울", "부산", None][i % 3] if i % 11 else None
        cat = "A" if i % 3 == 0 else "B"
        amount = q * p + (2000.0 if region == "서울" else 0.0) + float(rng.normal(0, 500))
        rows.append((i, q, p, age, region, cat, amount))
    return spark.createDataFrame(rows, "id int, quantity bigint, unit_price bigint, customer_age bigint, "
                                       "region string, category string, amount double")


def test_ridge_matches_closed_form(spark, scratch):
    df = _data(spark)
    prep = fit_preprocessing(df, ["quantity", "unit_price", "customer_age"], ["region", "category"])
    model = fit_ridge(df, "amount", prep, alpha=1.0)
    pdf = df.toPandas()
    cols = []
    for c in ["quantity", "unit_price", "customer_age"]:
        x = pdf[c].astype(float).fillna(prep.medians[c])
        cols.append((x - prep.means[c]) / prep.stds[c])
    for c in ["region", "category"]:
        filled = pdf[c].fillna(prep.fills[c])
        cols += [(filled == lv).astype(float) for lv in prep.levels[c]]
    X = np.column_stack(cols)
    y = pdf["amount"].to_numpy()
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + 1.0 * np.eye(X.shape[1]), Xc.T @ yc)
    b0 = y.mean() - X.mean(0) @ w
    terms = {r["term"]: r["coefficient"] for r in ridge_terms(model, prep, spark).collect()}
    assert terms["intercept"] == pytest.approx(b0, rel=1e-6)
    for name, coef in zip(prep.terms(), w):
        assert terms[name] == pytest.approx(coef, rel=1e-6, abs=1e-6)
    path = f"{scratch}/model"
    model.write().overwrite().save(path)
    cmp = compare_predictions(model, PipelineModel.load(path), df)
    assert cmp["equal"] and cmp["rows"] == 200
    other = fit_ridge(df.where("id < 100"), "amount", prep, alpha=1.0)
    assert not compare_predictions(model, other, df)["equal"]


def test_unseen_and_empty_levels(spark):
    train = spark.createDataFrame([("", None), ("a", None), ("a", None), (None, None)], "region string, category string")
    prep = fit_preprocessing(train, [], ["region", "category"], fill_mode="mode")
    assert prep.levels == {"region": ["", "a"], "category": []}
    rows = spark.createDataFrame([("", "x"), ("a", None), (None, None), ("new", "x")], "region string, category string")
    out = Pipeline(stages=preprocessing_stages(prep)).fit(rows).transform(rows).select("features").collect()
    assert [list(r["features"].toArray()) for r in out] == [[1, 0], [0, 1], [0, 1], [0, 0]]


def test_columns_with_different_numbers_of_levels(spark):
    rows = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "x")], "region string, category string")
    prep = fit_preprocessing(rows, [], ["region", "category"])
    out = Pipeline(stages=preprocessing_stages(prep)).fit(rows).transform(rows).select("features").collect()
    assert [list(r["features"].toArray()) for r in out] == [[1, 0, 0, 1], [0, 1, 0, 1], [0, 0, 1, 1]]


def test_many_levels_stay_sparse(spark):
    rows = spark.range(12_000).selectExpr("concat('level', id) AS name")
    prep = fit_preprocessing(rows, [], ["name"])
    vector = Pipeline(stages=preprocessing_stages(prep)).fit(rows).transform(rows).select("features").first()[0]
    assert vector.size == 12_000 and len(vector.indices) == 1


def test_mode_ties_take_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "region string")
    p = fit_preprocessing(df, [], ["region"])
    assert p.fills["region"] == "a" and p.levels["region"] == ["a", "b"]


def test_a_large_forest_is_fitted_in_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(models, "NODES_AT_ONCE", 400)
    rows = _data(spark).persist()
    train, test = rows.where("id % 4 > 0"), rows.where("id % 4 = 0")
    prep = fit_preprocessing(train, ["quantity", "unit_price"], ["region"], scale=False, fill_mode="constant")
    scored, reload = models.fit_and_score_forest(train, test, "amount", prep, scratch, num_trees=5, max_depth=6)
    saved = list(Path(scratch, "model").iterdir())
    assert len(saved) == 2 and reload["equal"] and reload["rows"] == test.count()
    # The prediction is the mean over all trees of all parts.
    each = [PipelineModel.load(str(part)) for part in saved]
    of_first = [sum(m.transform(test.where("id = 0")).first()["prediction"] * m.stages[-1].getNumTrees for m in each) / 5]
    assert [r["prediction"] for r in scored.where("id = 0").collect()] == pytest.approx(of_first)
    assert models.regression_metrics(scored, "amount")["r2"] > 0
