import json

from pyspark.sql import functions as F

from ledgerline.functions.numbers import shortest_decimal
from ledgerline.sources.feed import accepted_records, records_as_csv_text, scan_feed_records, validate_feed
from ledgerline.plans.feed import region_summary


def rec(region="A", amount=1000, month="2025-01", category="x", **extra):
    d = {"region": region, "amount": amount, "month": month, "category": category}
    d.update(extra)
    return d


# made-up feed files for the test, one per validation outcome
DOCS = [
    (1, json.dumps([rec(), rec("B", 1500, category="y")])),
    (2, json.dumps({"Sales": [rec(amount=2.5)], "sales": "ignored"})),
    (3, json.dumps({"sales": [rec("한국", 7)]}, ensure_ascii=True)),
    (4, "﻿" + json.dumps([rec()])),
    (5, '[{"region": "A", "amount": 1'),
    (6, json.dumps({"other": []})),
    (7, json.dumps({"Sales": {"a": 1}})),
    (8, json.dumps([rec(), 5])),
    (9, json.dumps([rec(), {"region": "A"}])),
    (10, json.dumps([rec(amount="12")])),
    (11, json.dumps([rec(amount=True)])),
    (12, json.dumps([rec(amount=-1)])),
    (13, json.dumps([rec(region=" 　\t")])),
    (14, json.dumps([rec(category=3)])),
    (15, json.dumps([])),
    (16, json.dumps([rec(amount=None)])),
    (17, json.dumps("text")),
]


def test_validation_kinds(spark):
    df = spark.createDataFrame(DOCS, "doc_id bigint, body string")
    got = {r["doc_id"]: (r["valid"], r["record_count"], r["error_index"], r["error_kind"])
           for r in validate_feed(df).drop("_records", "_facts").collect()}
    assert got[1] == (True, 2, None, None)
    assert got[2] == (True, 1, None, None)
    assert got[3] == (True, 1, None, None)
    assert got[4] == (False, None, None, "unparsable")
    assert got[5] == (False, None, None, "unparsable")
    assert got[6] == (False, None, None, "no_sales_key")
    assert got[7] == (False, None, None, "not_a_list")
    assert got[8] == (False, 2, 1, "not_an_object")
    assert got[9] == (False, 2, 1, "missing_key")
    assert got[10][3] == "amount_not_number" and got[11][3] == "amount_not_number"
    assert got[12][3] == "amount_negative"
    assert got[13][3] == "blank_text" and got[14][3] == "blank_text"
    assert got[15] == (True, 0, None, None)
    assert got[16][3] == "amount_not_number"
    assert got[17] == (False, None, None, "not_a_list")


def test_records_and_summary(spark):
    df = spark.createDataFrame(DOCS, "doc_id bigint, body string")
    recs = accepted_records(df).orderBy("doc_id", "position").collect()
    assert [(r["doc_id"], r["position"]) for r in recs] == [(1, 0), (1, 1), (2, 0), (3, 0)]
    assert recs[3]["region"] == "한국"
    s = {r["region"]: r for r in region_summary(accepted_records(df)).collect()}
    assert s["A"]["record_count"] == 2 and s["A"]["high_value_total"] == 1000.0
    assert s["A"]["first_seen"] == 100000
    scan = {(r["doc_id"], r["position"]): r for r in scan_feed_records(df).collect()}
    assert scan[(10, 0)]["amount_type"] == "string" and scan[(10, 0)]["amount"] is None
    assert scan[(8, 1)]["is_object"] is False and scan[(8, 1)]["extra_keys"] is None
    assert (4, 0) not in scan


def test_csv_text_forms(spark):
    body = json.dumps([{"month": "2025-01", "region": "A", "amount": 12.5, "category": True, "x": 1},
                       {"month": "2025-02", "region": None, "amount": 3}])
    out = records_as_csv_text(spark.createDataFrame([(1, body)], "doc_id bigint, body string")).collect()
    assert out[0]["amount"] == "12.5" and out[0]["category"] == "True"
    assert out[1]["amount"] == "3" and out[1]["region"] is None and out[1]["category"] is None


def test_numbers_are_written_with_the_fewest_digits(spark):
    numbers = [0.0, -0.0, 1.0, -1.5, 0.0001, 0.00009, 12345678.5, 1e15, 9999999999999998.0, 1e16, 1.5e-5, 1e23, 2.5e-307, 0.1 + 0.2, 2.0**-44, 1.7976931348623157e308, 1000.0]
    rows = spark.createDataFrame([(x,) for x in numbers], "x double").select("x", shortest_decimal(F.col("x")).alias("text")).collect()
    assert [r["text"] for r in rows] == [repr(x) for x in numbers]
