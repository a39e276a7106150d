from pyspark.sql import functions as F

from ledgerline.functions.passwords import password_verdict

# made-up passwords for the test, one per verdict
CASES = [
    (None, "missing"), ("", "too_short"), ("Ab1!", "too_short"), ("ÄÖÜäöüAb1", "no_symbol"),
    ("ABCDEFG1!", "no_lower"), ("abcdefg1!", "no_upper"), ("Abcdefgh!", "no_digit"),
    ("Abcdefg1_-", "no_symbol"), ("Abc def1 ", "no_symbol"), ("Abcdefg1\"", "ok"), ("Abcdef1{}", "ok"),
    ("가나다라마바사a", "no_upper"),
]


def test_each_rule(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(CASES)], "id int, password string")
    got = {r["id"]: r["v"] for r in df.select("id", password_verdict(F.col("password")).alias("v")).collect()}
    assert [got[i] for i in range(len(CASES))] == [v for _, v in CASES]
