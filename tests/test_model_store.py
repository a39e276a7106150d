import os

import numpy as np
import pytest

from ledgerline.operators.model_store import find_model, input_version, list_model, model_key
from ledgerline.plans import order_stats


def test_ridge_jobs_load_the_saved_model(spark, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    terms = {r["term"]: r["coefficient"] for r in order_stats.ridge_amount_model(spark, folder).collect()}

    def refuse(*_):
        raise AssertionError("a saved model was fitted again")

    monkeypatch.setattr(order_stats, "fit_ridge", refuse)
    monkeypatch.setattr(order_stats, "fit_preprocessing", refuse)
    monkeypatch.setattr(order_stats, "split_clean", refuse)
    assert {r["term"]: r["coefficient"] for r in order_stats.ridge_amount_model(spark, folder).collect()} == terms
    metrics = order_stats.ridge_holdout_metrics(spark, folder).first()
    trip = order_stats.ridge_model_round_trip(spark, folder).first()
    assert trip["equal"] and trip["scored_rows"] == metrics["test_rows"]
    scored = order_stats.ridge_batch_scoring(spark, folder)
    assert scored.count() == metrics["test_rows"] + metrics["train_rows"] and scored.where("prediction is null").isEmpty()
    with pytest.raises(AssertionError, match="again"):
        order_stats.amount_model(spark, folder, alpha=2.0)


def test_new_files_and_parameters_get_their_own_model(spark, scratch):
    spark.range(5).write.parquet(f"{scratch}/t")
    before = input_version(spark.read.parquet(f"{scratch}/t"))
    assert before == input_version(spark.read.parquet(f"{scratch}/t"))
    spark.range(5).write.mode("append").parquet(f"{scratch}/t")
    after = input_version(spark.read.parquet(f"{scratch}/t"))
    assert len({model_key("m", v, {"alpha": a}) for v in (before, after) for a in (1, 2)}) == 4
    key = model_key("m", scratch, {})
    assert find_model(spark, key) is None
    list_model(spark, key, "m", {"path": "old"})
    list_model(spark, key, "m", {"path": "é'\"new"})
    assert find_model(spark, key) == {"path": "é'\"new"}


def test_missing_amounts_are_estimated_by_the_exact_minimiser(spark, data_dir, monkeypatch):
    folder = os.path.join(data_dir, "sf0.001")
    estimates = order_stats.orders_missing_amount_estimates(spark, folder)
    numeric, levels = order_stats.MODEL_NUMERIC, order_stats.MODEL_CATEGORICAL
    orders = spark.read.parquet(f"{folder}/retail_orders.parquet").toPandas()
    present = orders[orders["amount"].notna()]
    low, high = present["amount"].quantile([0.25, 0.75])
    clean = present[present["amount"].between(low - 1.5 * (high - low), high + 1.5 * (high - low))]
    medians, modes = clean[list(numeric)].median(), {c: clean[c].mode().min() for c in levels}
    filled = clean[list(numeric)].astype(float).fillna(medians)

    def features(rows):
        scaled = (rows[list(numeric)].astype(float).fillna(medians) - filled.mean()) / filled.std(ddof=0)
        kinds = [(rows[c].fillna(modes[c]) == level).astype(float) for c in levels for level in sorted(clean[c].dropna().unique())]
        return np.column_stack([scaled, *kinds])

    x, y = features(clean), clean["amount"].to_numpy()
    centred = x - x.mean(axis=0)
    weights = np.linalg.solve(centred.T @ centred + np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    missing = orders[orders["amount"].isna()]
    expected = sorted((features(missing) - x.mean(axis=0)) @ weights + y.mean())
    assert len(expected) and np.allclose(sorted(r["estimate"] for r in estimates.collect()), expected, rtol=1e-6)

    def refuse(*_):
        raise AssertionError("a saved model was fitted again")

    monkeypatch.setattr(order_stats, "fit_ridge", refuse)
    assert order_stats.orders_missing_amount_estimates(spark, folder).count() == len(expected)
