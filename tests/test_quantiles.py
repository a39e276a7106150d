import numpy as np
import pytest

from ledgerline.operators.quantiles import approx_percentiles, exact_percentiles, order_statistics, rank_target


def _frame(spark, values, groups=None):
    rows = [(None if v is None else float(v), (groups[i] if groups else "g")) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "v double, g string")


@pytest.mark.parametrize("accuracy", [100, 100_000])
def test_exact_percentiles_match_numpy_linear(spark, accuracy):
    rng = np.random.default_rng(7)
    vals = list(rng.integers(0, 500, 3000).astype(float)) + [float("nan"), None, None]
    df = _frame(spark, vals)
    row = exact_percentiles(df, "v", {"a": 0.25, "b": 0.5, "c": 0.9}, accuracy=accuracy).first()
    present = np.array([v for v in vals if v is not None and v == v])
    assert row["n"] == len(present)
    for name, p in (("a", 0.25), ("b", 0.5), ("c", 0.9)):
        assert row[name] == pytest.approx(np.percentile(present, p * 100), abs=1e-9)


def test_small_and_grouped(spark):
    vals = [1, 2, 3, 4, 10, 5, 5]
    groups = ["x", "x", "x", "x", "y", "z", "z"]
    out = {r["g"]: r for r in exact_percentiles(_frame(spark, vals, groups), "v",
                                                {"q1": 0.25, "q3": 0.75}, ["g"], accuracy=100).collect()}
    assert out["x"]["q1"] == pytest.approx(1.75)
    assert out["x"]["q3"] == pytest.approx(3.25)
    assert out["y"]["q1"] == 10.0 and out["y"]["n"] == 1
    assert out["z"]["q3"] == 5.0


def test_rank_target_and_empty(spark):
    df = _frame(spark, [5, 3, 9, 1, 7])
    r = order_statistics(df, "v", [rank_target("k2", 2, 0.4)]).first()
    assert r["k2"] == 3.0
    empty = exact_percentiles(_frame(spark, [None, float("nan")]), "v", {"m": 0.5}).first()
    assert empty["n"] == 0 and empty["m"] is None


def test_approx_within_rank_error(spark):
    vals = list(range(10_000))
    row = approx_percentiles(_frame(spark, vals), "v", {"m": 0.5}, accuracy=100).first()
    assert abs(row["m"] - 5000) <= 0.01 * 10_000


@pytest.mark.parametrize("broadcast_groups", [1, 1000])
def test_groups_match_numpy_by_either_join(spark, monkeypatch, broadcast_groups):
    import ledgerline.operators.quantiles as q

    monkeypatch.setattr(q, "BROADCAST_GROUPS", broadcast_groups)
    rng = np.random.default_rng(11)
    vals = list(rng.normal(0, 10, 2000).round(1)) + [5.0] * 700 + [None, float("inf"), float("-inf")]
    groups = ["a" if i % 3 else None for i in range(len(vals))]
    out = {r["g"]: r for r in q.exact_percentiles(_frame(spark, vals, groups), "v", {"q1": 0.25, "q3": 0.75},
                                                  ["g"], accuracy=100).collect()}
    for g in ("a", None):
        present = np.array([v for v, k in zip(vals, groups) if k == g and v is not None])
        assert out[g]["n"] == len(present)
        assert out[g]["q1"] == pytest.approx(np.percentile(present, 25), abs=1e-9)
        assert out[g]["q3"] == pytest.approx(np.percentile(present, 75), abs=1e-9)
