import datetime as dt

from ledgerline.plans.sales import compare_sources, sales_ledger


def test_sources_side_by_side(spark):
    def sales(*rows):
        return spark.createDataFrame(rows, "month string, region string, amount double")

    out = compare_sources({
        "feed": sales(("2024-01", "East", 5.0), ("2024-01", "\u3000East ", 2.0), ("soon", "East", 1.0)),
        "order": sales(("2024-01", "East", 4.0), ("2024-01", None, 3.0), ("2024-01", "  ", 3.5)),
    })
    assert out.columns == ["month", "region", "feed_rows", "feed_total", "order_rows", "order_total"]
    assert {tuple(r) for r in out.collect()} == {
        ("2024-01", "East", 2, 7.0, 1, 4.0), ("soon", "East", 1, 1.0, 0, None), ("2024-01", None, 0, None, 2, 6.5)}


def test_ledger_holds_each_sale_once(spark):
    """Made-up sources: one feed file sent twice, an upload with a bad row, and orders that were loaded again."""
    def day(n):
        return dt.datetime(2025, 1, n)

    record = '{"month": "2025-01", "region": "%s", "amount": 10, "category": "tea"}'
    twice = "[" + ", ".join([record % "East"] * 2) + "]"  # a repeat within a file stays
    docs = spark.createDataFrame([(1, "a", twice, day(2)), (2, "b", twice, day(1)), (3, "c", "[" + record % " West" + "]", day(3)), (4, "d", "[{}]", day(4))],
                                 "doc_id bigint, file_name string, body string, received_at timestamp_ntz")
    uploads = spark.createDataFrame([(7, "u", "month,region,amount,category\n2025-02,North,5,tea\n2025-02,North,-5,tea\n", day(1))],
                                    "upload_id bigint, file_name string, content string, uploaded_at timestamp_ntz")

    def order(i, loaded, amount, region="South", date="2025-03-04"):
        return (i, date, region, "tea", None, None, 1, 1, None, amount, 5, day(loaded))

    orders = spark.createDataFrame(
        [order(1, 1, 100.0), order(1, 2, 90.0), order(1, 2, 90.0), order(2, 1, 7.0), order(2, 1, 8.0, "  "), order(3, 1, 4.0), order(3, 2, None),
         order(4, 1, float("nan")), order(5, 1, -3.0, date="soon"), order(6, 1, -3.0)],
        "order_id bigint, order_date string, region string, category string, payment_method string, customer_gender string, quantity bigint, "
        "unit_price bigint, customer_age bigint, amount double, customer_id bigint, loaded_at timestamp_ntz")
    found = sorted((tuple(r) for r in sales_ledger(docs, uploads, orders).collect()), key=str)
    assert found == sorted([
        ("feed", 2, 0, "2025-01", "East", "tea", 10.0), ("feed", 2, 1, "2025-01", "East", "tea", 10.0), ("feed", 3, 0, "2025-01", "West", "tea", 10.0),
        ("upload", 7, 2, "2025-02", "North", "tea", 5.0), ("order", 1, None, "2025-03", "South", "tea", 90.0),
        ("order", 2, None, "2025-03", "South", "tea", 7.0), ("order", 2, None, "2025-03", None, "tea", 8.0),
        ("order", 6, None, "2025-03", "South", "tea", -3.0)], key=str)
