"""Jobs that look at several sources of sales together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import blank_to_null, utrim
from ledgerline.operators.contracts import upload_contract, valid_rows
from ledgerline.plans.feed import later_copies
from ledgerline.plans.orders import orders_typed
from ledgerline.plans.uploads import KEYS, checked_rows, checked_uploads
from ledgerline.session import fresh_dir
from ledgerline.sources.feed import accepted_records
from ledgerline.sources.orders import read_orders, typed_orders
from ledgerline.sources.sinks import write_parquet
from ledgerline.tables import read_table


def compare_sources(sales: dict[str, DataFrame]) -> DataFrame:
    """Rows and total amount of each source per month and region, side by side.

    Each value of ``sales`` has the columns month, region and amount. All
    sources go through one aggregation, which combines rows before the shuffle;
    a month and region that a source lacks has 0 rows and no total there.
    """
    rows = reduce(DataFrame.unionByName, [
        df.select(utrim(F.col("month")).alias("month"), utrim(F.col("region")).alias("region"),
                  F.col("amount").cast("double").alias("amount"), F.lit(name).alias("source"))
        for name, df in sales.items()])
    region = F.when(F.col("region") != "", F.col("region"))
    figures = [x for name in sales for x in (
        F.count_if(F.col("source") == name).alias(f"{name}_rows"),
        F.sum(F.when(F.col("source") == name, F.col("amount"))).alias(f"{name}_total"))]
    return rows.withColumn("region", region).groupBy("month", "region").agg(*figures)


def sales_source_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly regional sales of feed files, uploads and orders, to see where a source is missing or far off."""
    rules = upload_contract()
    orders = orders_typed(spark, base_dir).where("amount is not null and not isnan(amount) and month is not null")
    uploads = valid_rows(checked_uploads(spark, base_dir, rules), KEYS, rules)
    feed = accepted_records(read_table(spark, base_dir, "order_feed_docs"))
    return compare_sources({"feed": feed, "upload": uploads, "order": orders})


def current_orders(orders: DataFrame) -> DataFrame:
    """The rows of each order_id's latest load, equal rows once; earlier loads are superseded.

    The latest load is found by an aggregation that combines rows before the shuffle.
    """
    latest = orders.groupBy(F.col("order_id").alias("_order")).agg(F.max("loaded_at").alias("_latest"))
    return (orders.join(latest, (F.col("order_id") == F.col("_order")) & (F.col("loaded_at") == F.col("_latest")))
            .select(*orders.columns).distinct())


def sales_ledger(feed_docs: DataFrame, uploads: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per sale: feed records without copied files, valid upload rows, and each order as last loaded.

    ``source_id`` and ``position`` lead back to the source row. Outliers, refunds and repeats within a file stay.
    """
    rules = upload_contract()
    feed = accepted_records(feed_docs.join(later_copies(feed_docs), "doc_id", "left_anti"))
    entries = valid_rows(checked_rows(uploads, rules), KEYS, rules)
    current = typed_orders(current_orders(orders)).where("amount is not null and month is not null")
    sources = [("feed", feed, "doc_id", F.col("position")), ("upload", entries, "upload_id", F.col("row_no")),
               ("order", current, "order_id", F.lit(None))]
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(name).alias("source"), F.col(key).cast("bigint").alias("source_id"), position.cast("int").alias("position"),
                    utrim(F.col("month")).alias("month"), blank_to_null(F.col("region")).alias("region"),
                    blank_to_null(F.col("category")).alias("category"), F.col("amount").cast("double").alias("amount"))
        for name, rows, key, position in sources])


def sales_ledger_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean table of sales that reports start from, written once and read back."""
    ledger = sales_ledger(read_table(spark, base_dir, "order_feed_docs"), read_table(spark, base_dir, "entry_uploads"),
                          read_orders(spark, base_dir))
    return spark.read.parquet(write_parquet(ledger, fresh_dir(spark, "sales_ledger")))
