import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.functions.probability import chi_square_upper_p, student_t_two_sided_p
from ledgerline.operators.stats import chi_square_test, correlation_matrix, histogram, kde, welch_t_test


def test_published_tail_probabilities(spark):
    row = spark.range(1).select(
        chi_square_upper_p(F.lit(74.99185234526905), F.lit(49)).alias("chi"),
        student_t_two_sided_p(F.lit(0.72690376), F.lit(230000.0)).alias("t")).first()
    assert row["chi"] == pytest.approx(0.009853605191471963, abs=1e-12)
    assert row["t"] == pytest.approx(0.4672857, abs=1e-6)


def test_welch_closed_form(spark):
    a = [10.0, 12.0, 9.0, 14.0, 11.0]
    b = [20.0, 18.0, 25.0]
    df = spark.createDataFrame([("서울", x) for x in a] + [("부산", x) for x in b] + [("서울 ", 1.0)],
                               "region string, amount double")
    r = welch_t_test(df, "region", "서울", "부산").first()
    va, vb = np.var(a, ddof=1) / len(a), np.var(b, ddof=1) / len(b)
    t = (np.mean(a) - np.mean(b)) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
    assert r["n1"] == 5 and r["n2"] == 3
    assert r["t"] == pytest.approx(t) and r["df"] == pytest.approx(dof)
    assert 0 <= r["p_value"] <= 1 and r["significant"] == (r["p_value"] < 0.05)


def test_chi_square_yates_clamped_and_empty_cells(spark):
    rows = []
    for region in ("A", "B"):
        rows += [(region, "x")] * 20 + [(region, "y")] * 40
    r = chi_square_test(spark.createDataFrame(rows, "region string, category string"), "region", "category").first()
    assert r["dof"] == 1 and r["statistic"] == 0.0 and r["p_value"] == pytest.approx(1.0)
    rows = [("A", "x")] * 5 + [("A", "y")] * 5 + [("B", "x")] * 5 + [("C", "z")] * 3
    r = chi_square_test(spark.createDataFrame(rows, "region string, category string"), "region", "category").first()
    assert (r["regions"], r["categories"], r["dof"]) == (3, 3, 4)
    obs = np.array([[5, 5, 0], [5, 0, 0], [0, 0, 3]], dtype=float)
    exp = obs.sum(1, keepdims=True) * obs.sum(0, keepdims=True) / obs.sum()
    assert r["statistic"] == pytest.approx(((obs - exp) ** 2 / exp).sum())
    assert r["min_expected"] == pytest.approx(exp.min())


def test_histogram_last_bin_holds_max(spark):
    df = spark.createDataFrame([(float(x),) for x in [0, 1, 2, 3, 50, 100]], "amount double")
    h = histogram(df, "amount", 50).collect()
    assert len(h) == 50 and sum(r["count"] for r in h) == 6
    assert h[-1]["count"] == 1 and h[0]["count"] == 2 and h[1]["count"] == 2 and h[25]["count"] == 1


def test_kde_matches_numpy(spark):
    xs = np.array([1.0, 2.0, 2.0, 3.5, 7.0, 8.0])
    out = kde(spark.createDataFrame([(float(x),) for x in xs], "amount double"), "amount", 200, 50).collect()
    h = xs.std(ddof=1) * len(xs) ** (-0.2)
    for r in (out[0], out[77], out[199]):
        d = np.exp(-((r["x"] - xs) / h) ** 2 / 2).sum() / (len(xs) * h * math.sqrt(2 * math.pi))
        assert r["density"] == pytest.approx(d)
        assert r["scaled"] == pytest.approx(d * len(xs) * (xs.max() - xs.min()) / 50)


def test_correlation_pairwise_and_constant(spark):
    rows = [(1.0, 2.0, 5.0, None), (2.0, 4.1, 5.0, 1.0), (3.0, 6.3, 5.0, 2.0), (4.0, 7.9, 5.0, 2.5)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    m = {(r["col_a"], r["col_b"]): r for r in correlation_matrix(df, ["a", "b", "c", "d"]).collect()}
    assert len(m) == 16
    assert m[("a", "b")]["corr"] == pytest.approx(np.corrcoef([1, 2, 3, 4], [2, 4.1, 6.3, 7.9])[0, 1])
    assert m[("a", "c")]["corr"] is None and m[("a", "a")]["corr"] == 1.0
    assert m[("a", "d")]["pairs"] == 3
    assert m[("a", "d")]["corr"] == pytest.approx(np.corrcoef([2, 3, 4], [1, 2, 2.5])[0, 1])
