import pytest

from ledgerline.operators.aggregate import group_summary, range_group_summary, summary_order
from ledgerline.operators.outliers import iqr_audit, iqr_fences, iqr_filter


STEPS = [5.0 * i for i in range(20)]  # with the far value: quartiles 25 and 75, so fences at -50 and 150


def _table(spark):
    rows = [(("north", "south", "west")[i % 3], "tea" if i % 2 else "rice", a) for i, a in enumerate(STEPS)]
    rows += [("north", "tea", 700.0), ("west", None, None), (None, "rice", float("nan"))]
    return spark.createDataFrame(rows, "region string, category string, amount double")


def test_fences_and_filter(spark):
    df = _table(spark)
    fences = iqr_fences(df)
    assert (fences.q1, fences.q3, fences.lower, fences.upper) == (25.0, 75.0, -50.0, 150.0)
    kept = iqr_filter(df, fences)
    assert sorted(r["amount"] for r in kept.collect()) == STEPS
    audit = iqr_audit(df, fences).first()
    assert (audit["rows_before"], audit["missing"], audit["outliers"], audit["kept"]) == (23, 2, 1, 20)
    summary = group_summary(kept, ["region", "category"]).orderBy(*summary_order(["region", "category"])).collect()
    totals = [r["total"] for r in summary]
    assert len(summary) == 6 and totals == sorted(totals, reverse=True) and sum(totals) == sum(STEPS)


def test_value_on_fence_is_kept_and_null_keys_group(spark):
    rows = [(None, None, 1.0), ("a", None, 2.0), ("a", "b", 3.0), ("a", "b", 4.0), ("z", "b", 5.0)]
    df = spark.createDataFrame(rows, "region string, category string, amount double")
    f = iqr_fences(df)
    assert f.q1 == 2.0 and f.q3 == 4.0 and f.lower == -1.0 and f.upper == 7.0
    fence = spark.createDataFrame([("a", "b", 7.0)], df.schema)
    assert iqr_filter(df.unionByName(fence), f).count() == 6
    s = range_group_summary(df, ["region", "category"], f.lower, f.upper)
    keys = {(r["region"], r["category"]) for r in s.collect()}
    assert (None, None) in keys and ("a", None) in keys


def test_zero_iqr_and_no_values_fail(spark):
    same = spark.createDataFrame([(1.0,), (1.0,), (1.0,)], "amount double")
    with pytest.raises(ValueError):
        iqr_fences(same)
    none = spark.createDataFrame([(None,), (float("nan"),)], "amount double")
    with pytest.raises(ValueError):
        iqr_fences(none)
