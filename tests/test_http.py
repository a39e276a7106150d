import pytest

from ledgerline.sources.http import fetch_json, require_objects


def _replies(spark, *urls):
    """Made-up replies: the address names the kind."""
    kinds = {"good": (200, '{"a": 1}', None), "list": (200, "[1]", None), "text": (200, "<html>", None),
             "lost": (404, "{}", "Not Found"), "down": (None, None, "URLError: refused")}
    requests = spark.createDataFrame(list(enumerate(urls)), "request_id bigint, request_url string")
    return fetch_json(requests, lambda url, timeout: kinds[url])


def test_good_replies_pass(spark):
    assert require_objects(_replies(spark, "good", "good")).count() == 2


@pytest.mark.parametrize("kind", ["list", "text", "lost", "down"])
def test_any_other_reply_fails_the_batch(spark, kind):
    with pytest.raises(ValueError, match=f"from {kind}: "):
        require_objects(_replies(spark, "good", kind))
