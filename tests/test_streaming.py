import os

from pyspark.sql import functions as F

from ledgerline import tables
from ledgerline.operators.profile import duplicate_count
from ledgerline.sources.orders import typed_orders, ORDER_COLUMNS
from ledgerline.streaming import orders_incremental_ingest, orders_latest_upsert, orders_stream_monthly_totals
from ledgerline.streaming.jobs import merge_latest


def _split_table(spark, data_dir, scratch, parts=4):
    """A copy of the odd order rows as several files, so the stream sees several batches."""
    src = spark.read.parquet(os.path.join(data_dir, "odd", "retail_orders.parquet"))
    base = os.path.join(scratch, "tables")
    src.repartition(parts).write.parquet(os.path.join(base, "retail_orders.parquet"))
    return base, src


def test_ingest_resumes_exactly_once(spark, data_dir, scratch):
    base, src = _split_table(spark, data_dir, scratch)
    work = os.path.join(scratch, "ingest")
    first = orders_incremental_ingest(spark, base, work, max_files_per_trigger=1)
    again = orders_incremental_ingest(spark, base, work, max_files_per_trigger=1)
    expected = typed_orders(src.select(*ORDER_COLUMNS)).select(*first.columns)
    assert first.count() == again.count() == src.count()
    assert again.exceptAll(expected).count() == 0 and expected.exceptAll(again).count() == 0


def test_upsert_latest_wins_and_is_idempotent(spark, data_dir, scratch):
    base, src = _split_table(spark, data_dir, scratch)
    work = os.path.join(scratch, "upsert")
    out = orders_latest_upsert(spark, base, work, max_files_per_trigger=1)
    assert out.count() == src.select("order_id").distinct().count()
    latest = src.groupBy("order_id").agg(F.max("loaded_at").alias("m"))
    assert out.join(latest, "order_id").where(F.col("loaded_at") != F.col("m")).count() == 0
    twice = merge_latest(out, src.select(*ORDER_COLUMNS), "order_id", "loaded_at")
    assert twice.exceptAll(out).count() == 0 and out.exceptAll(twice).count() == 0


def test_monthly_totals_match_batch(spark, data_dir, scratch):
    base, src = _split_table(spark, data_dir, scratch)
    out = {r["month"]: (r["total"], r["rows"]) for r in
           orders_stream_monthly_totals(spark, base, os.path.join(scratch, "m"), max_files_per_trigger=2).collect()}
    t = typed_orders(src.select(*ORDER_COLUMNS)).where("month is not null and amount is not null")
    exp = {r["month"]: (r["t"], r["n"]) for r in
           t.groupBy("month").agg(F.sum("amount").alias("t"), F.count("*").alias("n")).collect()}
    assert out.keys() == exp.keys()
    for k in exp:
        assert out[k][1] == exp[k][1] and abs(out[k][0] - exp[k][0]) <= 1e-6 * abs(exp[k][0])


def test_rows_are_dealt_out_before_they_are_merged_or_compared(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 50)
    batch = spark.range(400).selectExpr("id % 300 as k", "id as at", "'x' as v")
    merged = merge_latest(None, batch, "k", "at")
    assert merged.rdd.getNumPartitions() == 8
    assert {(r.k, r["at"]) for r in merged.collect()} == {(k, k + 300 if k < 100 else k) for k in range(300)}
    assert duplicate_count(batch.select("k", "v"), "k").first()[:] == (400, 300, 100, 100)
