"""Jobs over the order exports (retail_orders): ingest, profiling, outlier
removal, grouped summaries and reconciliation.

Outlier fences are exact interpolated quartiles (see operators.quantiles);
once computed they are plain literals, so the range filter reaches the
Parquet scan and every grouped summary is a single partial/final aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.tables import literal_frame

from ledgerline.functions.dates import month_label, parse_order_day
from ledgerline.operators.aggregate import (crosstab_long, group_summary, range_group_summary, sort_aggregated,
                                            summary_order)
from ledgerline.operators.outliers import Fences, fences_frame, fences_from, iqr_audit, iqr_fences, iqr_filter
from ledgerline.operators.profile import column_profile, duplicate_count, negative_zero_counts, numeric_describe
from ledgerline.operators.quantiles import approx_percentiles
from ledgerline.operators.reconcile import assert_all_match, reconcile
from ledgerline.operators.sampling import seeded_sample
from ledgerline.session import fresh_dir
from ledgerline.sources.orders import NUMERIC_COLUMNS, ORDER_COLUMNS, ROW_KEYS, read_orders, typed_orders
from ledgerline.sources.sinks import format_decimals, write_csv, write_json, write_parquet

GROUP_KEYS = ("region", "category")
HEAD_ROWS = 15


@dataclass
class CleanOrders:
    """Raw rows, their fences and the kept rows (lazily defined)."""

    raw: DataFrame
    fences: Fences
    clean: DataFrame


def clean_orders(spark: SparkSession, base_dir: str, with_row_key: bool = False) -> CleanOrders:
    raw = read_orders(spark, base_dir, with_row_key=with_row_key)
    fences = iqr_fences(raw, "amount")
    return CleanOrders(raw, fences, iqr_filter(raw, fences, "amount"))


# -- ingest ---------------------------------------------------------------

def orders_typed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order rows (order_day, month, NaN-free amount), written as Parquet and read back."""
    typed = typed_orders(read_orders(spark, base_dir))
    path = write_parquet(typed, fresh_dir(spark, "orders_typed"))
    return spark.read.parquet(path)


def orders_parquet_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write typed orders to a fresh folder, read back three columns, compare as multisets."""
    typed = typed_orders(read_orders(spark, base_dir))
    path = write_parquet(typed, fresh_dir(spark, "orders_roundtrip"))
    cols = ["order_id", "amount", "loaded_at"]
    back = spark.read.parquet(path).select(*cols)
    expected = typed.select(*cols)
    written = expected.count()
    read = back.count()
    mismatched = expected.exceptAll(back).count() + back.exceptAll(expected).count()
    ok = written == read and mismatched == 0
    return literal_frame(spark, [(written, read, mismatched, ok)],
                                 "rows_written bigint, rows_read bigint, mismatched_rows bigint, ok boolean")


# -- profiling ------------------------------------------------------------

def orders_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return column_profile(read_orders(spark, base_dir))


def orders_numeric_describe(spark: SparkSession, base_dir: str) -> DataFrame:
    return numeric_describe(read_orders(spark, base_dir), NUMERIC_COLUMNS)


def orders_duplicate_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_count(read_orders(spark, base_dir), id_col="order_id")


def orders_negative_zero_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return negative_zero_counts(read_orders(spark, base_dir), NUMERIC_COLUMNS)


# -- outliers -------------------------------------------------------------

def orders_iqr_fences(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_orders(spark, base_dir)
    return fences_frame(raw, iqr_fences(raw, "amount"))


def orders_iqr_filtered(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows inside the fences, all columns unchanged; fails when none is kept."""
    c = clean_orders(spark, base_dir)
    kept = c.clean.persist()
    if kept.isEmpty():
        raise ValueError("outlier removal kept no rows")
    return kept


def orders_iqr_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_orders(spark, base_dir)
    return iqr_audit(raw, iqr_fences(raw, "amount"), "amount")


def orders_approx_quartiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-scan quartiles (rank error <= n / 10,000) and fences, for very large tables."""
    q = approx_percentiles(read_orders(spark, base_dir), "amount", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return q.select("q1", "median", "q3", iqr.alias("iqr"), (F.col("q1") - 1.5 * iqr).alias("lower"),
                    (F.col("q3") + 1.5 * iqr).alias("upper"))


# -- grouped summaries ----------------------------------------------------

def summary_from_clean(clean: DataFrame) -> DataFrame:
    return sort_aggregated(group_summary(clean, GROUP_KEYS, "amount"), *summary_order(GROUP_KEYS))


def clean_group_summary_core(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outlier-free total / mean / count by region and category (no reporting side steps)."""
    return summary_from_clean(clean_orders(spark, base_dir).clean)


def clean_group_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean-and-aggregate workflow.

    Profiles the raw table (schema, missing counts, numeric description),
    takes the fences from the described quartiles, accounts for every row,
    summarises the kept rows by region and category, and reconciles the result
    with the bound-parameter range form. One new folder receives the profile,
    description and accounting as JSON and the summary as headed CSV with two decimals.
    """
    raw, root = read_orders(spark, base_dir), fresh_dir(spark, "clean_group_summary")
    write_json(column_profile(raw), f"{root}/profile")
    description = numeric_describe(raw, NUMERIC_COLUMNS).persist()
    write_json(description, f"{root}/description")
    amounts = description.where("column_name = 'amount'").first()
    description.unpersist()
    fences = fences_from(amounts["p25"], amounts["p75"])
    audit = iqr_audit(raw, fences).persist()
    write_json(audit, f"{root}/rows")
    kept = audit.first()["kept"]
    audit.unpersist()
    summary = summary_from_clean(iqr_filter(raw, fences)).persist()
    if summary.agg(F.sum("count")).first()[0] != kept:
        raise AssertionError("the groups do not account for every kept row")
    other = range_summary_sql(spark, raw, fences.lower, fences.upper)
    assert_all_match(reconcile(summary, other, GROUP_KEYS, exact=["count"], approx=["total", "mean"]))
    write_csv(format_decimals(summary, ["total", "mean"]), f"{root}/summary")
    return summary


# NaN sorts above every bound and NULL compares with none, so both drop out.
RANGE_GROUP_SUMMARY_SQL = """
SELECT region, category, sum(amount) AS total, avg(amount) AS mean, count(*) AS count
FROM {orders} WHERE amount >= :lo AND amount <= :hi GROUP BY ALL
"""


def range_summary_sql(spark: SparkSession, raw: DataFrame, lo: float, hi: float) -> DataFrame:
    """The range-filtered summary written as SQL with bound parameters (an independent form)."""
    return spark.sql(RANGE_GROUP_SUMMARY_SQL, args={"lo": float(lo), "hi": float(hi)}, orders=raw)


def orders_range_group_summary(spark: SparkSession, base_dir: str, lo: float | None = None,
                               hi: float | None = None) -> DataFrame:
    """Summary for rows with lo <= amount <= hi; default bounds are the IQR fences."""
    raw = read_orders(spark, base_dir)
    if lo is None or hi is None:
        f = iqr_fences(raw, "amount")
        lo = f.lower if lo is None else lo
        hi = f.upper if hi is None else hi
    return sort_aggregated(range_group_summary(raw, GROUP_KEYS, lo, hi), *summary_order(GROUP_KEYS))


def group_summary_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both forms of the outlier-free summary, compared per group; fails on any disagreement."""
    raw = read_orders(spark, base_dir)
    f = iqr_fences(raw, "amount")
    side_a = summary_from_clean(iqr_filter(raw, f))
    side_b = range_summary_sql(spark, raw, f.lower, f.upper)
    report = reconcile(side_a, side_b, GROUP_KEYS, exact=["count"], approx=["total", "mean"]).persist()
    return assert_all_match(report)


def clean_summary_head(spark: SparkSession, base_dir: str, n: int = HEAD_ROWS) -> DataFrame:
    """First n groups of the ordered clean summary, rounded, with the total group count."""
    summary = clean_group_summary_core(spark, base_dir).persist()
    groups = summary.count()
    from ledgerline.operators.aggregate import top_by
    head = top_by(summary, summary_order(GROUP_KEYS), n, "position")
    return head.select("position", "region", "category", F.round("total", 2).alias("total"),
                       F.round("mean", 2).alias("mean"), "count", F.lit(groups).cast("bigint").alias("groups"))


def region_category_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chart-ready clean summary without NULL keys, written as JSON for a bar chart."""
    clean = clean_orders(spark, base_dir).clean
    s = group_summary(clean.where(F.col("region").isNotNull() & F.col("category").isNotNull()),
                      GROUP_KEYS, "amount").transform(lambda d: sort_aggregated(d, "region", "category")).persist()
    if s.isEmpty():
        raise ValueError("no groups left for the chart")
    write_json(s, fresh_dir(spark, "region_category_series"))
    return s


def orders_region_category_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    return crosstab_long(clean_orders(spark, base_dir).clean, "region", "category")


def clean_with_month(clean: DataFrame) -> DataFrame:
    return clean.withColumn("month", month_label(parse_order_day(F.col("order_date")))).where(
        F.col("month").isNotNull())


def orders_monthly_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    c = clean_with_month(clean_orders(spark, base_dir).clean)
    return sort_aggregated(c.groupBy("month").agg(F.sum("amount").alias("total"), F.count(F.lit(1)).alias("rows")),
                           "month")


def monthly_region_clean_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    c = clean_with_month(clean_orders(spark, base_dir).clean)
    return sort_aggregated(group_summary(c, ["month", "region"], "amount"), "month", F.col("region").asc_nulls_last())


def orders_seeded_sample(spark: SparkSession, base_dir: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """Reproducible sample of clean rows keyed by physical row identity."""
    clean = clean_orders(spark, base_dir, with_row_key=True).clean
    return seeded_sample(clean, ROW_KEYS, n, seed).select(*ORDER_COLUMNS)


def month_completeness(typed: DataFrame) -> DataFrame:
    """How many rows and how much of the total each month had after every month of loading.

    Late rows are counted per (month, load_month) first, so the running sums go over a
    few rows a month, whatever the size of the table.
    """
    loaded = (typed.where("month is not null and amount is not null")
              .groupBy("month", month_label(F.col("loaded_at")).alias("load_month"))
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("total")))
    whole = Window.partitionBy("month")
    so_far = whole.orderBy(F.col("load_month").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return loaded.select("month", "load_month", "rows", "total", F.sum("rows").over(so_far).alias("rows_so_far"),
                         F.sum("total").over(so_far).alias("total_so_far"),
                         (F.sum("rows").over(so_far) / F.sum("rows").over(whole)).alias("share_so_far"))


def orders_month_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How each month's sales fill up as late orders are loaded, to decide when its report can be closed."""
    return month_completeness(typed_orders(read_orders(spark, base_dir)))


def cohort_retention(typed: DataFrame) -> DataFrame:
    """Customers by month of their first order, and how many of them order again in each later month.

    One shuffle brings a customer's distinct months together, at most one entry for each calendar
    month; a customer with very many orders is reduced to that before it.
    """
    number = F.year("order_day") * 12 + F.month("order_day") - 1
    months = (typed.where("customer_id is not null and order_day is not null")
              .groupBy("customer_id").agg(F.collect_set(number).alias("months")))
    active = (months.select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
              .groupBy("first", (F.col("month") - F.col("first")).alias("months_after")).agg(F.count(F.lit(1)).alias("active_customers")))
    customers = F.max(F.when(F.col("months_after") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    cohort = month_label(F.make_date((F.col("first") / 12).cast("int"), F.col("first") % 12 + 1, F.lit(1)))
    return active.select(cohort.alias("cohort"), "months_after", customers.alias("cohort_customers"), "active_customers",
                         (F.col("active_customers") / customers).alias("share"))


def customer_cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many customers order again in the months after their first order."""
    return cohort_retention(typed_orders(read_orders(spark, base_dir)))


CONCENTRATION_TOP = 10


def orders_customer_concentration(spark: SparkSession, base_dir: str, top: int = CONCENTRATION_TOP) -> DataFrame:
    """The largest customers by row count, with their share of all rows and of the present amount.

    Per-customer counts are one partial/final aggregation (a customer with a
    large share of rows is combined map-side), and the top customers come
    from a TakeOrderedAndProject; the overall totals are one more aggregate.
    NULL customer ids form their own group.
    """
    from ledgerline.operators.aggregate import top_by
    raw = read_orders(spark, base_dir)
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    per = raw.groupBy("customer_id").agg(F.count(F.lit(1)).alias("rows"), F.sum(amount).alias("amount_total"))
    tot = raw.agg(F.count(F.lit(1)).alias("r"), F.sum(amount).alias("a")).first()
    ranked = top_by(per, [F.col("rows").desc(), F.col("customer_id").asc_nulls_last()], top, "rank")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "customer_id", "rows", "amount_total",
        (F.col("rows") / F.lit(float(tot["r"]))).alias("row_share"),
        (F.col("amount_total") / F.lit(float(tot["a"] or 0.0) or None)).alias("amount_share"))
