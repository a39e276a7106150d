import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.numbers import nan_to_null, parse_float_like, reads_as_number
from ledgerline.sources import sinks
from ledgerline.sources.orders import load_order_csv, ORDER_COLUMNS
from ledgerline.sources.sinks import write_csv
from ledgerline.sources.typed_csv import load_untyped_csv, read_typed_csv, typed_text

SCHEMA = ("order_id bigint, order_date string, region string, category string, payment_method string, customer_gender string, "
          "quantity bigint, unit_price bigint, customer_age bigint, amount string, customer_id bigint, loaded_at string")


def order(i, region, amount, category="tea", age=30):
    return (i, "2025-01-02", region, category, "card", "F", 1, 5, age, amount, 7, "2025-01-02 03:04:05.000006")


# made up for the test: padding, quotes, line breaks, tokens for missing values and text that only resembles them
ORDERS = [order(1, " north\t", "12.5"), order(2, 'a "quoted", b\nc', "NaN"), order(3, "N/A", "abc"), order(4, " NA", "-3e2"),
          order(5, "　서울　", None), order(6, "na", "0", category=None, age=None), order(6, "na", "0", category=None, age=None)]


@pytest.mark.parametrize("bom", [False, True])
def test_exports_return_as_written(spark, scratch, bom):
    columns = list(reversed(ORDER_COLUMNS))
    path = write_csv(spark.createDataFrame(ORDERS, SCHEMA).repartition(2).select(*columns), f"{scratch}/orders", bom=bom)
    loaded = load_order_csv(spark, path)
    assert loaded.columns == list(ORDER_COLUMNS)
    got = sorted(loaded.collect(), key=lambda r: r.order_id)
    assert [r.region for r in got] == [" north\t", 'a "quoted", b\nc', None, " NA", "　서울　", "na", "na"]
    assert [r.amount for r in got] == [12.5, None, None, -300.0, None, 0.0, 0.0]
    assert got[5] == got[6] and got[5].category is None and got[5].customer_age is None
    assert {r.loaded_at for r in got} == {dt.datetime(2025, 1, 2, 3, 4, 5, 6)}


def test_missing_columns_are_named(spark, scratch):
    path = write_csv(spark.createDataFrame(ORDERS, SCHEMA).drop("region", "amount"), f"{scratch}/orders")
    with pytest.raises(ValueError, match=r"\['amount', 'region'\]"):
        load_order_csv(spark, path)


def test_files_with_other_headers_are_read_by_name(spark, scratch):
    folder, orders = f"{scratch}/new orders + more", spark.createDataFrame(ORDERS, SCHEMA).coalesce(1)
    once = sorted(load_order_csv(spark, write_csv(orders, f"{scratch}/once")).collect(), key=str)
    write_csv(orders, folder)
    write_csv(orders.select(*reversed(orders.columns)), folder, mode="append", bom=True)
    write_csv(orders.drop("customer_age"), folder, mode="append")
    loaded = load_order_csv(spark, folder)
    assert loaded.count() == 3 * len(ORDERS) and loaded.where("customer_age = 30").count() == 10
    assert all(row in loaded.collect() for row in once)
    write_csv(orders.drop("region"), folder, mode="append")
    with pytest.raises(ValueError, match="region"):
        load_order_csv(spark, folder)


def test_types_follow_all_rows(spark, scratch):
    rows = [(str(i), f"{i}.5", "true", None, "7") for i in range(500)]
    columns = "whole string, part string, yes string, none string, late string"
    path = write_csv(spark.createDataFrame(rows, columns).repartition(3), f"{scratch}/typed")
    assert [kind for _, kind in read_typed_csv(spark, path).dtypes] == ["bigint", "double", "boolean", "string", "bigint"]
    write_csv(spark.createDataFrame([("NA", "1", "False", "", "x")], columns), path, mode="append")  # one late text
    loaded = read_typed_csv(spark, path)
    assert [kind for _, kind in loaded.dtypes] == ["bigint", "double", "boolean", "string", "string"]
    assert loaded.where("whole is null").count() == 1 and loaded.agg({"part": "sum"}).first()[0] == 500 * 499 / 2 + 251


def test_untyped_files_report_and_keep_their_types(spark, scratch):
    first = spark.createDataFrame([("1", "1", "2025-01-02 03:04:05.5", "9223372036854775808", "2025-01-02", None), ("-2", "2e3", "NA", "1", "2025-01-03", "")],
                                  "whole string, part string, time string, long string, day string, none string")
    path = write_csv(first, f"{scratch}/in")
    other = spark.createDataFrame([("2025-02-30T00:00:00", " 7", "+3")], "unreal string, padded string, whole string")
    write_csv(other, path, mode="append", bom=True)
    types = {r["column_name"]: tuple(r)[1:] for r in load_untyped_csv(spark, path, f"{scratch}/out", ["whole", "padded"]).collect()}
    assert types == {"whole": ("bigint", 3, 0), "part": ("double", 3, 1), "time": ("timestamp", 3, 2), "long": ("double", 3, 1),
                     "day": ("string", 3, 1), "none": (None, 3, 3), "unreal": ("string", 3, 2), "padded": ("string", 3, 2)}
    back = spark.read.parquet(f"{scratch}/out")
    assert back.agg({"whole": "sum"}).first()[0] == 2 and dict(back.dtypes)["time"] == "timestamp" and back.where("padded = ' 7'").count() == 1
    with pytest.raises(ValueError, match=r"\['amount'\]"):
        load_untyped_csv(spark, path, f"{scratch}/failed", ["whole", "amount"])


def test_only_likely_texts_are_cast(spark):
    texts = ["5", " 5 ", "+7", "-7", "5.5", "\t1\n", "TRUE", "yes ", "n", "maybe", "", "서울", "9" * 30, "1 2", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    for kind in ("bigint", "boolean"):
        guarded = typed_text(F.col("t"), kind)
        assert "rlike" in str(guarded).lower()  # a failed cast costs far more than the look
        assert rows.select(guarded, F.col("t").try_cast(kind)).where(~F.col("t").try_cast(kind).eqNullSafe(guarded)).count() == 0


def test_numbers_are_told_by_their_look(spark):
    texts = ["1", " 1.5　", "+.5", "1e3", "nan", "-NaN", "inf", "+Infinity", "-inf", "++inf", "+-inf", "1,5", "1d", ".", "5\n", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    has_value = nan_to_null(parse_float_like(F.col("t"))).isNotNull()
    assert [r.t for r in rows.where(F.coalesce(reads_as_number(F.col("t")), F.lit(False)) != has_value).collect()] == []


def test_written_csv_files_stay_small_enough_for_one_task(spark, scratch, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_CSV_FILE", 10)
    rows = spark.range(35).coalesce(1)
    path = sinks.write_csv(rows, f"{scratch}/out")
    back = spark.read.option("header", True).csv(path)
    assert back.select("_metadata.file_path").distinct().count() == 4
    assert sorted(int(r.id) for r in back.collect()) == list(range(35))
