"""Tagging with stand-in completion functions: retries, errors, alignment and call counts."""

import time

import pytest

from ledgerline.functions.prompt import SYSTEM_MESSAGE, description_of
from ledgerline.operators import enrich
from tests.fixtures import PRODUCT_COLUMNS, PRODUCTS


class Flaky:
    """Rate-limited ``failures`` times, then answers."""

    def __init__(self, failures):
        self.failures, self.calls = failures, 0

    def __call__(self, prompt):
        self.calls += 1
        if self.calls <= self.failures:
            raise enrich.RateLimited("429")
        return "tags"


def test_rate_limits_are_retried_with_backoff():
    waits = []
    model = Flaky(2)
    assert enrich.complete_with_retries(model, "p", waits.append) == "tags"
    assert model.calls == 3 and waits == [5, 10]


def test_persistent_rate_limit_gives_the_error_text_without_a_last_wait():
    waits = []
    model = Flaky(99)
    assert enrich.complete_with_retries(model, "p", waits.append) == "Error: Rate limit exceeded"
    assert model.calls == 5 and waits == [5, 10, 20, 40]


def test_other_failures_become_the_answer():
    def boom(prompt):
        raise ValueError("boom")
    assert enrich.complete_with_retries(boom, "p", lambda s: None) == "Error: boom"


def slow_for_early_rows(prompt):
    """Answers the alphabetically first descriptions last, to scramble completion order."""
    text = description_of(prompt)
    time.sleep(0.2 if text < "p" else 0.0)
    return "tags for " + text


def test_each_row_gets_its_own_answer(spark):
    products = spark.createDataFrame(PRODUCTS, PRODUCT_COLUMNS)
    _, enriched = enrich.enrich_products(products, slow_for_early_rows, partitions=2, threads=4)
    rows = enriched.collect()
    assert len(rows) == len(PRODUCTS)
    for r in rows:
        assert r["llm_tags"] == (None if r["description"] is None else "tags for " + r["description"])
    assert enriched.columns == products.columns + ["llm_tags"]


def test_one_call_per_distinct_description(spark):
    products = spark.createDataFrame(PRODUCTS, PRODUCT_COLUMNS)
    calls = spark.sparkContext.accumulator(0)

    def counting(prompt):
        calls.add(1)
        return "x"

    tags, _ = enrich.enrich_products(products, counting, partitions=2, threads=2)
    assert tags.count() == 3
    assert calls.value == 3


def test_keyword_tags_are_deterministic():
    from ledgerline.functions.prompt import prompt_text
    assert enrich.keyword_tags(prompt_text("Wireless mouse, ergonomic")) == "Ergonomic, Mouse, Wireless"


@pytest.mark.parametrize("text", ["", "  ", 'quote " and\nline break', "naïve café"])
def test_prompt_round_trips_the_description(text):
    from ledgerline.functions.prompt import prompt_text
    assert description_of(prompt_text(text)) == text


class _Response:
    def __init__(self, body):
        self.body = body

    def read(self):
        return self.body

    def __enter__(self):
        return self

    def __exit__(self, *exc):
        return False


def test_chat_client_reads_key_from_environment_and_maps_rate_limits(monkeypatch):
    import io
    import json
    import urllib.error

    seen = {}

    def fake_open(request, timeout):
        seen["auth"] = request.get_header("Authorization")
        seen["body"] = json.loads(request.data)
        if seen["body"]["messages"][1]["content"] == "limit me":
            raise urllib.error.HTTPError(request.full_url, 429, "Too Many Requests", {}, io.BytesIO(b""))
        return _Response(json.dumps({"choices": [{"message": {"content": "Tag A, Tag B"}}]}).encode())

    # A made-up key and endpoint for the test; no request leaves the process.
    monkeypatch.setenv("TEST_MODEL_KEY", "made-up-key")
    monkeypatch.setattr("urllib.request.urlopen", fake_open)
    model = enrich.ChatCompletions("https://models.invalid/v1/chat/completions", "m", key_variable="TEST_MODEL_KEY")
    assert model("describe this") == "Tag A, Tag B"
    assert seen["auth"] == "Bearer made-up-key"
    assert seen["body"]["messages"][0]["content"] == SYSTEM_MESSAGE
    with pytest.raises(enrich.RateLimited):
        model("limit me")
    assert enrich.complete_with_retries(model, "limit me", lambda s: None) == "Error: Rate limit exceeded"
