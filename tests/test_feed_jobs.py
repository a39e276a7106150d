"""The feed jobs over a few made-up files, with every expected row written out."""

import datetime as dt
import json

import pytest

from ledgerline.plans import feed


def line(region, amount, month="2025-03", category="tea"):
    return {"region": region, "amount": amount, "month": month, "category": category}


FIRST = json.dumps([line("north", 1000), line("south", 400, category="rice"), line("north", 2500.5, "2025-04")])
SECOND = json.dumps({"sales": [line("south", 1000.25), line("east", 2500.5), line("east", 1)]})
# made up for the test: 13 repeats 10, 14 and 15 are rejected copies of each other, 16 holds no records
FILES = [(10, FIRST, 5), (11, SECOND, 1), (13, FIRST, 4), (14, "[{", 2), (15, "[{", 2), (16, "[]", 3), (17, FIRST + " ", 9)]


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("feed"))
    rows = [(i, f"f{i}.json", dt.datetime(2025, 5, day), body) for i, body, day in FILES]
    (spark.createDataFrame(rows, "doc_id bigint, file_name string, received_at timestamp_ntz, body string")
     .repartition(3).write.parquet(f"{folder}/order_feed_docs.parquet"))
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_threshold_filters(spark, base):
    reached = rows(feed.feed_high_value_records(spark, base))
    assert [r[:4] for r in reached] == [(10, 0, "north", 1000.0), (10, 2, "north", 2500.5), (11, 0, "south", 1000.25), (11, 1, "east", 2500.5),
                                        (13, 0, "north", 1000.0), (13, 2, "north", 2500.5), (17, 0, "north", 1000.0), (17, 2, "north", 2500.5)]
    assert rows(feed.feed_records_over(spark, base)) == [r for r in reached if r[3] > 1000]
    assert rows(feed.feed_high_value_records(spark, base, 9999.0)) == []


def test_totals_and_counts(spark, base):
    assert rows(feed.feed_region_high_value_totals(spark, base)) == [("east", 2500.5), ("north", 10501.5), ("south", 1000.25)]
    assert dict(rows(feed.feed_region_counts(spark, base))) == {"north": 6, "south": 4, "east": 2}
    assert rows(feed.feed_distinct_regions(spark, base)) == [("east",), ("north",), ("south",)]
    assert rows(feed.feed_month_category_totals(spark, base)) == [
        ("2025-03", "rice", 1200.0), ("2025-03", "tea", 6501.75), ("2025-04", "tea", 7501.5)]


def test_lists_keep_order_and_repeats(spark, base):
    lists = dict(rows(feed.feed_category_amount_lists(spark, base)))
    assert lists == {"rice": [400.0] * 3, "tea": [1000.0, 2500.5, 1000.25, 2500.5, 1.0, 1000.0, 2500.5, 1000.0, 2500.5]}


def test_rankings_break_ties_by_input_order(spark, base):
    assert [r[:3] for r in rows(feed.feed_top_records(spark, base))] == [(1, 10, 2), (2, 11, 1), (3, 13, 2)]
    assert rows(feed.feed_top_records(spark, base, 0)) == []
    with pytest.raises(ValueError):
        feed.feed_top_records(spark, base, -1)
    assert rows(feed.feed_most_common_regions(spark, base)) == [(1, "north", 6), (2, "south", 4), (3, "east", 2)]


def test_summary_and_control_totals(spark, base):
    summary = {r[0]: r[1:] for r in rows(feed.feed_sales_summary(spark, base))}
    assert summary == {"north": (6, 6, 10501.5, 1000000), "south": (4, 1, 1000.25, 1000001), "east": (2, 1, 2500.5, 1100001)}
    assert rows(feed.feed_control_totals(spark, base)) == [(12, 12, 14002.25, 14002.25, True)]


def test_copied_files(spark, base):
    found = feed.feed_copied_files(spark, base)
    assert found.columns == ["doc_id", "original_doc_id", "valid", "records", "total"]
    assert sorted(rows(found)) == [(10, 13, True, 3, 3900.5), (15, 14, False, 0, 0.0)]
