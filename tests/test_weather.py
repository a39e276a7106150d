import datetime as dt
import json
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from ledgerline.functions.clock import local_time_text
from ledgerline.sources.http import call_budget, fetch_json
from ledgerline.sources.sinks import write_csv

T0 = dt.datetime(2025, 1, 1, 12, 0, 0)


def _t(s):
    return T0 + dt.timedelta(seconds=s)


def weather(t):
    return json.dumps({"current_weather": {"temperature": t}})


COUNTRY = json.dumps({"name": {"common": "X"}, "timezones": ["UTC+09:00"]})

# made-up endpoint replies for the test
REPLIES = [
    (1, 1, 1, "weather", "u", 200, weather(20.5), _t(0)),
    (2, 1, 1, "country", "u", 200, COUNTRY, _t(1)),
    (3, 1, 2, "weather", "u", 500, "error", _t(2)),
    (4, 1, 2, "weather", "u", 200, weather(" 7 "), _t(3)),  # retry wins: later
    (5, 1, 2, "country", "u", 200, COUNTRY, _t(2)),
    (6, 2, 1, "weather", "u", 200, weather(1.0), _t(10)),
    (7, 2, 1, "country", "u", 200, json.dumps({"timezones": []}), _t(10)),
    (8, 3, 3, "weather", "u", 200, weather(3), _t(20)),
    (9, 3, 3, "country", "u", 200, COUNTRY, _t(20)),
]


def test_local_time_daylight_saving(spark):
    row = spark.range(1).select(
        local_time_text(F.lit(dt.datetime(2025, 7, 1, 12, 0)), F.lit("America/New_York")).alias("a"),
        local_time_text(F.lit(dt.datetime(2025, 1, 1, 12, 0)), F.lit("America/New_York")).alias("b"),
        local_time_text(F.lit(dt.datetime(2025, 1, 1, 12, 0)), F.lit(None).cast("string")).alias("c")).first()
    assert (row["a"], row["b"], row["c"]) == ("07/01/2025 08:00", "01/01/2025 07:00", None)


def fake_transport(url, timeout):
    # an in-process stand-in for the endpoint, made up for the test
    if "bad" in url:
        return 404, "not found", "HTTPError"
    return 200, json.dumps({"url": url}), None


def test_fetch_with_fake_transport(spark):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    reqs = spark.createDataFrame([(1, "https://x/ok"), (2, "https://x/bad")], "request_id bigint, request_url string")
    out = {r["request_id"]: r for r in fetch_json(reqs, fake_transport, 1.0, 2).collect()}
    assert out[1]["status"] == 200 and json.loads(out[1]["body"])["url"] == "https://x/ok"
    assert out[2]["status"] == 404 and out[2]["error"] == "HTTPError"


def answering_transport(url, timeout):
    # an in-process stand-in for both endpoints, made up for the test: no weather at latitude 50
    if "latitude" in url:
        return (503, "busy", "HTTPError") if "latitude=50" in url else (200, json.dumps({"current_weather": {"temperature": 4.5}}), None)
    return 200, json.dumps({"timezones": ["UTC"]}), None


def test_calls_of_all_tasks_stay_within_the_budget():
    assert [call_budget(*x) for x in ((1, 8), (4, 8), (20, 8), (0, 8))] == [(1, 1), (4, 1), (8, 2), (1, 1)]
