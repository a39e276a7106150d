"""Jobs over the JSON sales feed (order_feed_docs).

A file is accepted only when every record passes the strict rules; all
record-level summaries then run over the accepted records. Input order is
(doc_id, position), an explicit key carried by every record, so ordered
results never depend on partition order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.aggregate import most_common, sort_aggregated, top_by
from ledgerline.session import fresh_dir
from ledgerline.sources.feed import accepted_records, records_as_csv_text, scan_feed_records, validate_feed
from ledgerline.sources.sinks import write_csv, write_json
from ledgerline.tables import literal_frame, read_table

THRESHOLD = 1000.0
TOP_LIMIT = 3
POSITION_BASE = 100_000
REL_TOL = 1e-9


def _docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "order_feed_docs").select("doc_id", "body")


def feed_document_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-file verdict; rejected files are also written to a quarantine folder with their first error."""
    v = validate_feed(_docs(spark, base_dir)).select("doc_id", "valid", "record_count", "error_index", "error_kind").persist()
    write_json(v.where(~F.col("valid")), fresh_dir(spark, "feed_quarantine"))
    return v


def feed_record_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return scan_feed_records(_docs(spark, base_dir))


def _accepted(spark: SparkSession, base_dir: str) -> DataFrame:
    return accepted_records(_docs(spark, base_dir))


def feed_high_value_records(spark: SparkSession, base_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    return _accepted(spark, base_dir).where(F.col("amount") >= F.lit(threshold)).orderBy("doc_id", "position")


def feed_records_over(spark: SparkSession, base_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    return _accepted(spark, base_dir).where(F.col("amount") > F.lit(threshold)).orderBy("doc_id", "position")


def feed_region_high_value_totals(spark: SparkSession, base_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    r = _accepted(spark, base_dir).where(F.col("amount") >= F.lit(threshold))
    return sort_aggregated(r.groupBy("region").agg(F.sum("amount").cast("double").alias("total")), "region")


def feed_region_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _accepted(spark, base_dir).groupBy("region").agg(F.count(F.lit(1)).alias("records"))


def feed_category_amount_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amounts per category in (doc_id, position) order, duplicates kept.

    The output holds a whole category in one array by definition; the list is
    built with partial aggregation and sorted once per category.
    """
    r = _accepted(spark, base_dir)
    lists = r.groupBy("category").agg(F.collect_list(F.struct("doc_id", "position", "amount")).alias("_l"))
    return lists.select("category", F.transform(F.array_sort("_l"), lambda s: s["amount"]).alias("amounts"))


def feed_month_category_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _accepted(spark, base_dir)
    return sort_aggregated(r.groupBy("month", "category").agg(F.sum("amount").cast("double").alias("total")),
                           "month", "category")


def feed_distinct_regions(spark: SparkSession, base_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    r = _accepted(spark, base_dir).where(F.col("amount") >= F.lit(threshold))
    return sort_aggregated(r.select("region").distinct(), "region")


def feed_top_records(spark: SparkSession, base_dir: str, limit: int = TOP_LIMIT) -> DataFrame:
    r = _accepted(spark, base_dir)
    order = [F.col("amount").desc(), F.col("doc_id").asc(), F.col("position").asc()]
    return top_by(r, order, limit, "rank").withColumn("rank", F.col("rank").cast("int"))


def feed_most_common_regions(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _accepted(spark, base_dir)
    out = most_common(r, "region", F.struct("doc_id", "position"), "records")
    return out.withColumn("rank", F.col("rank").cast("int"))


def region_summary(records: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    hv = F.col("amount") >= F.lit(threshold)
    return records.groupBy("region").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(hv).alias("high_value_count"),
        F.coalesce(F.sum(F.when(hv, F.col("amount"))), F.lit(0.0)).cast("double").alias("high_value_total"),
        F.min(F.col("doc_id") * POSITION_BASE + F.col("position")).alias("first_seen"),
    )


def control_totals(records: DataFrame, summary: DataFrame, threshold: float = THRESHOLD) -> dict:
    """Overall filtered total and count versus the sums of the per-region figures."""
    overall = records.agg(F.count(F.lit(1)).alias("records"),
                          F.coalesce(F.sum(F.when(F.col("amount") >= F.lit(threshold), F.col("amount"))),
                                     F.lit(0.0)).alias("total")).first()
    groups = summary.agg(F.coalesce(F.sum("record_count"), F.lit(0)).alias("c"),
                         F.coalesce(F.sum("high_value_total"), F.lit(0.0)).alias("t")).first()
    total, gsum = float(overall["total"]), float(groups["t"])
    ok = overall["records"] == groups["c"] and abs(total - gsum) <= REL_TOL * max(abs(total), abs(gsum))
    return {"records": int(overall["records"]), "count_sum": int(groups["c"]),
            "high_value_total": total, "group_total_sum": gsum, "ok": bool(ok)}


def feed_sales_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-region summary of accepted records; control totals must agree; written as JSON."""
    records = _accepted(spark, base_dir).persist()
    summary = region_summary(records).persist()
    check = control_totals(records, summary)
    if not check["ok"]:
        raise AssertionError(f"control totals disagree: {check}")
    write_json(summary, fresh_dir(spark, "feed_sales_summary"))
    return summary


def feed_control_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    records = _accepted(spark, base_dir).persist()
    check = control_totals(records, region_summary(records))
    if not check["ok"]:
        raise AssertionError(f"control totals disagree: {check}")
    return literal_frame(spark, [tuple(check.values())],
                         "records bigint, count_sum bigint, high_value_total double, group_total_sum double, ok boolean")


def feed_to_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Object records rewritten as CSV fields; written as headed UTF-8 CSV with a BOM."""
    rows = records_as_csv_text(_docs(spark, base_dir)).persist()
    write_csv(rows.orderBy("doc_id", "position").select("month", "region", "amount", "category"),
              fresh_dir(spark, "feed_csv"), bom=True)
    return rows


def later_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, original_doc_id) of files whose whole body equals that of a file received earlier.

    Bodies are compared by digest, so the shuffle carries no texts; the first file of
    each digest is found with partial aggregation, however often a body was sent.
    """
    digested = docs.select("doc_id", "received_at", F.sha2("body", 256).alias("digest"))
    firsts = (digested.groupBy("digest")
              .agg(F.min(F.struct("received_at", "doc_id")).alias("first"), F.count(F.lit(1)).alias("files"))
              .where(F.col("files") > 1).select("digest", F.col("first.doc_id").alias("original_doc_id")))
    return digested.join(firsts, "digest").where("doc_id <> original_doc_id").select("doc_id", "original_doc_id")


def copied_files(docs: DataFrame) -> DataFrame:
    """Each file that is a later copy, with what its records add again."""
    amounts = F.aggregate("_facts", F.lit(0.0), lambda total, f: total + f["amount_value"])
    checked = validate_feed(docs).select(
        "doc_id", "valid", F.when(F.col("valid"), F.col("record_count")).otherwise(0).cast("bigint").alias("records"),
        F.when(F.col("valid"), amounts).otherwise(0.0).alias("total"))
    return later_copies(docs).join(checked, "doc_id").select("doc_id", "original_doc_id", "valid", "records", "total")


def feed_copied_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed files received more than once, with the records and sales that each copy adds to the totals."""
    return copied_files(read_table(spark, base_dir, "order_feed_docs"))
