"""Stream jobs that stop, between batches or within one, go on without losing or repeating rows."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from ledgerline.sources.orders import ORDER_COLUMNS, typed_orders
from ledgerline.streaming import orders_incremental_ingest, orders_latest_upsert, weather_stream_enrichment
from ledgerline.streaming.tables import BucketedTable


def _tables(spark, data_dir, scratch, split):
    """The small tables, of which ``split`` lies in three files."""
    base = os.path.join(scratch, "tables")
    for name in {"cities", "zone_countries", "api_responses", split}:
        rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        rows.repartition(3 if name == split else 1).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def _same(left, right):
    return left.count() == right.count() and left.exceptAll(right).isEmpty()


def _stop_in_second_batch(monkeypatch, after_writing):
    write = BucketedTable.write

    def stopping(self, rows, touched, version):
        if version != 1 or after_writing:
            write(self, rows, touched, version)
        if version == 1:
            raise RuntimeError("stopped")

    monkeypatch.setattr(BucketedTable, "write", stopping)


@pytest.mark.parametrize("after_writing", [False, True])
def test_upsert_goes_on_after_a_stop_within_a_batch(spark, data_dir, scratch, monkeypatch, after_writing):
    base, work = _tables(spark, data_dir, scratch, "retail_orders"), os.path.join(scratch, "work")
    with monkeypatch.context() as patch:
        _stop_in_second_batch(patch, after_writing)
        with pytest.raises(StreamingQueryException):
            orders_latest_upsert(spark, base, work, max_files_per_trigger=1)
    out = orders_latest_upsert(spark, base, work, max_files_per_trigger=1)
    rows = spark.read.parquet(f"{base}/retail_orders.parquet").select(*ORDER_COLUMNS)
    newest = rows.groupBy("order_id").agg(F.max("loaded_at").alias("loaded_at"))
    assert _same(out.select("order_id", "loaded_at"), newest)
    assert out.exceptAll(rows.distinct()).isEmpty()


def test_ingest_takes_files_that_arrive_between_two_runs(spark, data_dir, scratch):
    source = spark.read.parquet(os.path.join(data_dir, "odd", "retail_orders.parquet"))
    base, work = os.path.join(scratch, "tables"), os.path.join(scratch, "work")
    early = source.where("order_id % 2 = 0")
    early.write.parquet(f"{base}/retail_orders.parquet")
    assert orders_incremental_ingest(spark, base, work).count() == early.count()
    source.where("order_id % 2 <> 0 or order_id is null").write.mode("append").parquet(f"{base}/retail_orders.parquet")
    out = orders_incremental_ingest(spark, base, work)
    assert _same(out, typed_orders(source.select(*ORDER_COLUMNS)).select(*out.columns))


def test_a_batch_leaves_other_buckets_alone(spark, scratch):
    table = BucketedTable(spark, f"{scratch}/t", "k", "k bigint, v string", 4)
    rows = spark.range(40).selectExpr("id AS k", "'old' AS v")
    table.write(rows, [0, 1, 2, 3], 0)
    table.write(rows.limit(0), [2], 1)
    assert sorted(os.listdir(f"{scratch}/t/v=1"))[-1] == "bucket=2"
    assert table.read([2]).isEmpty() and not table.read([2], before=1).isEmpty()
    assert _same(table.read(), rows.where("pmod(hash(k), 4) <> 2"))
