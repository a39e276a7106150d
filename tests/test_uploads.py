from ledgerline.operators.contracts import apply_contract, reject_rows, upload_contract, valid_rows
from ledgerline.sources.uploads import parse_uploads, split_csv_text

# made-up upload files for the test: BOM, CRLF, quoted fields and faulty values
UPLOAD = "﻿category,amount,month,region\r\n" + "\r\n".join([
    "tea,-3,2024-12,north",
    "\"salt, fine\",.5,2024-12,　north　",
    "",
    ",7e2,2024-11,\"say \"\"west\"\"\"",
    "tea,1,2024-00,north",
    "tea,1,2024-12,\t",
    " ,+12.25, 2024-10 ,east",
    ",7e2,2024-11,\"say \"\"west\"\"\"",
    "tea,,2024-12,north,more",
])

ODD = "region,amount,month,category\n" + "\n".join([
    "\"서울, 중구\",\"1,200\",2025-13,A",
    "부산,NaN,2025-1,B",
    "대구,abc,2025/04,C",
    "인천,5,2025-07",
    "광주,6,2025-08,D,extra1,extra2",
    "\"줄\n바꿈\",7,2025-09,\"say \"\"hi\"\"\"",
])


def test_split_csv_text():
    recs = split_csv_text(ODD)
    assert [r[0] for r in recs] == [2, 3, 4, 5, 6, 7]
    assert recs[0][1:5] == ("2025-13", "서울, 중구", "1,200", "A")
    assert recs[3][4] is None
    assert recs[4][5:7] == (2, "extra1")
    assert recs[5][2] == "줄\n바꿈" and recs[5][4] == 'say "hi"'


def test_contract_keeps_good_rows_and_names_each_fault(spark):
    df = spark.createDataFrame([(1, UPLOAD)], "upload_id bigint, content string")
    rules = upload_contract()
    checked = apply_contract(parse_uploads(df), rules)
    valid = valid_rows(checked, ["upload_id", "row_no"], rules).select("row_no", "month", "region", "amount", "category").orderBy("row_no")
    west = ("2024-11", 'say "west"', 700.0, None)
    assert [tuple(r) for r in valid.collect()] == [(3, "2024-12", "north", 0.5, "salt, fine"), (4, *west), (7, "2024-10", "east", 12.25, None), (8, *west)]
    rejected = {(r["row_no"], r["field"]) for r in reject_rows(checked, ["upload_id", "row_no"]).collect()}
    assert rejected == {(2, "amount"), (5, "month"), (6, "region"), (9, "amount"), (9, "extra")}


def test_contract_odd_values(spark):
    df = spark.createDataFrame([(2, ODD)], "upload_id bigint, content string")
    checked = apply_contract(parse_uploads(df), upload_contract())
    rej = {(r["row_no"], r["field"]): (r["error_type"], r["raw_value"])
           for r in reject_rows(checked, ["upload_id", "row_no"]).collect()}
    assert rej[(2, "amount")] == ("float_parsing", "1,200")
    assert rej[(2, "month")][0] == "string_pattern_mismatch"
    assert rej[(3, "amount")][0] == "greater_than"
    assert rej[(4, "amount")][0] == "float_parsing"
    assert rej[(6, "extra")] == ("extra_forbidden", "extra1")
    assert (5, "category") not in rej
