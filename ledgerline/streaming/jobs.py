"""The streaming jobs. Each returns the final table, read back in batch form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.contracts import apply_contract, reject_documents, reject_rows, upload_contract, valid_rows
from ledgerline.plans.weather import city_verdicts, enrichment_records
from ledgerline.session import fresh_dir
from ledgerline.sources.feed import explode_records, typed_record_columns, validate_feed
from ledgerline.sources.orders import ORDER_COLUMNS, typed_orders
from ledgerline.sources.uploads import ENTRY_COLUMNS, parse_uploads
from ledgerline.streaming.tables import (BucketedTable, batch_folder, bucket_of, latest_version, read_version, table_stream,
                                         touched_buckets, write_version)
from ledgerline.tables import dealt, read_table

#: Buckets of the tables that batches update in place. More of them suit larger tables.
BUCKETS = 64

RECORD_COLUMNS = ("doc_id", "position", "region", "amount", "month", "category")


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _file_sink(df: DataFrame, path: str, checkpoint: str):
    return (df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
            .outputMode("append").trigger(availableNow=True).start())


def _dirs(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir or fresh_dir(spark, name)


def feed_stream_ingest(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate feed files as they arrive; accepted records to ``records``, rejected files to ``quarantine``."""
    root = _dirs(spark, "feed_stream", work_dir)
    docs = table_stream(spark, base_dir, "order_feed_docs", max_files_per_trigger)
    checked = validate_feed(docs.select("doc_id", "body"))
    records = explode_records(checked.where("valid")).select(
        "doc_id", "position", *typed_record_columns(F.col("_f")))
    rejected = checked.where(~F.col("valid")).select("doc_id", "error_kind", "error_index", "record_count")
    q1 = _file_sink(records, f"{root}/records", f"{root}/_checkpoints/records")
    q2 = _file_sink(rejected, f"{root}/quarantine", f"{root}/_checkpoints/quarantine")
    _run(q1)
    _run(q2)
    return spark.read.parquet(f"{root}/records").select(*RECORD_COLUMNS)


def entry_stream_quarantine(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate uploads as they arrive; valid rows to ``valid``, failing fields to ``rejects``."""
    root = _dirs(spark, "entry_stream", work_dir)
    uploads = table_stream(spark, base_dir, "entry_uploads", max_files_per_trigger)
    rules = upload_contract()
    checked = apply_contract(parse_uploads(uploads), rules)
    keys = ("upload_id", "row_no")
    q1 = _file_sink(valid_rows(checked, keys, rules), f"{root}/valid", f"{root}/_checkpoints/valid")
    q2 = _file_sink(reject_rows(checked, keys), f"{root}/rejects", f"{root}/_checkpoints/rejects")
    q3 = _file_sink(reject_documents(checked, keys, [*ENTRY_COLUMNS, "extras"]), f"{root}/reject_documents",
                    f"{root}/_checkpoints/reject_documents")
    for q in (q1, q2, q3):
        _run(q)
    return spark.read.parquet(f"{root}/valid")


INGEST_COLUMNS = ("order_id", "order_day", "month", "region", "category", "amount", "customer_id", "loaded_at")


def orders_incremental_ingest(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Append typed order rows as files arrive; late rows are never dropped (no watermark)."""
    root = _dirs(spark, "orders_ingest", work_dir)
    raw = table_stream(spark, base_dir, "retail_orders", max_files_per_trigger).select(*ORDER_COLUMNS)
    _run(_file_sink(typed_orders(raw), f"{root}/typed", f"{root}/_checkpoints/typed"))
    return spark.read.parquet(f"{root}/typed").select(*INGEST_COLUMNS)


def orders_stream_monthly_totals(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Running totals per order month; the state keeps every month, so late rows always count.

    Each micro-batch emits the complete (small) result, which overwrites the
    result table - idempotent on replay.
    """
    root = _dirs(spark, "orders_monthly", work_dir)
    typed = typed_orders(table_stream(spark, base_dir, "retail_orders", max_files_per_trigger).select(*ORDER_COLUMNS))
    monthly = (typed.where(F.col("month").isNotNull() & F.col("amount").isNotNull())
               .groupBy("month").agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("rows")))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, f"{root}/result", batch_id)

    q = (monthly.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", f"{root}/_checkpoints/monthly").trigger(availableNow=True).start())
    _run(q)
    v = latest_version(spark, f"{root}/result")
    if v is None:
        return spark.createDataFrame([], "month string, total double, rows bigint")
    return read_version(spark, f"{root}/result", v).orderBy("month")


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str, order_col: str) -> DataFrame:
    """Union and keep, per key, the row with the greatest ``order_col`` (ties: greatest whole row).

    Exact repeats collapse, and re-applying a batch changes nothing. Rows are
    dealt out by key first: the max over a struct sorts them, and most keys have one row.
    """
    cols = [c for c in batch.columns]
    rest = [c for c in cols if c not in (key, order_col)]
    both = batch if current is None else current.select(*cols).unionByName(batch.select(*cols))
    best = dealt(both, key).groupBy(key).agg(F.max(F.struct(order_col, *rest)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in [order_col, *rest]]).select(*cols)


def orders_latest_upsert(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Current state per order_id, the latest loaded_at winning, merged batch by batch.

    A batch reads and rewrites only the buckets of order_id that it touches.
    """
    root = _dirs(spark, "orders_upsert", work_dir)
    raw = table_stream(spark, base_dir, "retail_orders", max_files_per_trigger).select(*ORDER_COLUMNS)
    target = BucketedTable(spark, f"{root}/target", "order_id", raw.schema, BUCKETS)

    def merge(batch: DataFrame, batch_id: int) -> None:
        touched = touched_buckets(batch, "order_id", BUCKETS)
        current = target.read(touched, before=batch_id)
        target.write(merge_latest(current, batch, "order_id", "loaded_at"), touched, batch_id)

    q = (raw.writeStream.foreachBatch(merge).option("checkpointLocation", f"{root}/_checkpoints/upsert")
         .trigger(availableNow=True).start())
    _run(q)
    return target.read()


REPLY_SCHEMA = ("response_id bigint, run_id bigint, city_id bigint, endpoint string, request_url string, "
                "status int, body string, fetched_at timestamp_ntz")
ENRICHED_SCHEMA = ("run_id bigint, city_id bigint, city string, temperature_value double, "
                   "temperature_text string, country_code string, local_time string")


def weather_stream_enrichment(spark: SparkSession, base_dir: str, work_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Enrich runs as replies arrive; a run's records appear once all its cities succeed.

    Replies are kept per batch id (overwritten on replay) in buckets of run_id.
    Each batch derives the buckets it touches again, from all of their replies
    so far, and leaves the others as they are.
    """
    root = _dirs(spark, "weather_stream", work_dir)
    replies_root = f"{root}/replies"
    records = BucketedTable(spark, f"{root}/records", "run_id", ENRICHED_SCHEMA, BUCKETS)
    cities = read_table(spark, base_dir, "cities")
    zones = read_table(spark, base_dir, "zone_countries")
    stream = table_stream(spark, base_dir, "api_responses", max_files_per_trigger)

    def step(batch: DataFrame, batch_id: int) -> None:
        touched = touched_buckets(batch, "run_id", BUCKETS)
        (batch.withColumn("bucket", bucket_of("run_id", BUCKETS)).repartition("bucket")
         .write.partitionBy("bucket").mode("overwrite").parquet(batch_folder(replies_root, batch_id)))
        replies = (spark.read.schema(f"{REPLY_SCHEMA}, batch_id bigint, bucket int").parquet(replies_root)
                   .where(F.col("bucket").isin(touched)).drop("batch_id", "bucket"))
        records.write(enrichment_records(city_verdicts(replies, cities, zones)), touched, batch_id)

    q = (stream.writeStream.foreachBatch(step).option("checkpointLocation", f"{root}/_checkpoints/replies")
         .trigger(availableNow=True).start())
    _run(q)
    return records.read()
