"""Jobs whose results must not depend on session settings, file layout or degenerate values."""

from ledgerline.operators.contracts import apply_contract, upload_contract, valid_rows
from ledgerline.operators.stats import pairwise_welch
from ledgerline.plans import feed, order_stats


def test_split_does_not_depend_on_file_layout(spark, data_dir, scratch):
    base = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{base}/retail_orders.parquet").repartition(3, "customer_id").write.parquet(f"{scratch}/retail_orders.parquet")
    one, other = (order_stats.orders_train_test_split(spark, b).where("is_test") for b in (base, scratch))
    assert one.count() > 0 and one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_feed_validation_columns(spark, data_dir):
    verdicts = feed.feed_document_validation(spark, f"{data_dir}/sf0.001")
    assert verdicts.columns == ["doc_id", "valid", "record_count", "error_index", "error_kind"]


def test_groups_without_variance_have_no_statistic(spark):
    rows = [(g, v) for g, v in (("a", 1.0), ("b", 2.0)) for _ in range(3)]
    found = pairwise_welch(spark.createDataFrame(rows, "region string, amount double"), "region").collect()
    assert len(found) == 1 and found[0]["t"] is None and found[0]["p_value"] is None


def test_amounts_beyond_all_numbers_are_rejected(spark):
    rows = [(i, "2025-03", "x", amount, "c") for i, amount in enumerate(["12.5", "inf", "1e999", "-Infinity", "NaN"])]
    rules = upload_contract()
    checked = apply_contract(spark.createDataFrame(rows, "id int, month string, region string, amount string, category string"), rules, None)
    assert [r["id"] for r in valid_rows(checked, ["id"], rules).collect()] == [0]
