"""Tagging in batches: calls are counted over a stop and over later runs (descriptions are made up)."""

import os
import uuid

import pytest

from ledgerline.functions.prompt import description_of
from ledgerline.operators import enrich, marts
from ledgerline.plans import flows, loading, tagging
from ledgerline.plans.loads import LoadStore
from tests.fixtures import ITEM_COLUMNS, ITEMS, PRODUCT_COLUMNS, frames
from tests.oracle import assert_matches


def counting_model(folder, fails=()):
    """Answers with the description and leaves one file per call."""
    os.makedirs(folder, exist_ok=True)

    def answer(prompt):
        text = description_of(prompt)
        with open(os.path.join(folder, uuid.uuid4().hex), "w", encoding="utf-8") as file:
            file.write(text)
        if text in fails:
            raise ValueError("no answer")
        return text.upper()
    return answer


def calls(folder):
    texts = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            texts.append(file.read())
    return sorted(texts)


def test_a_stopped_run_calls_once_per_description_and_later_runs_only_for_new_or_failed_ones(spark, scratch):
    store, texts = LoadStore(spark, scratch, "tagging"), [f"text {i}" for i in range(30)] + [""]
    store.ensure_namespace()

    def products(descriptions):
        return spark.createDataFrame([(f"P{i}", "n", None, None, t, None, None) for i, t in enumerate(descriptions)], PRODUCT_COLUMNS)

    def stop(batch):
        raise KeyboardInterrupt

    first, model = os.path.join(scratch, "calls-1"), counting_model(os.path.join(scratch, "calls-1"), fails=["text 3"])
    rows = products(texts + texts + [None])
    with pytest.raises(KeyboardInterrupt):
        tagging.tag_products(store, rows, model, run="a", batch_rows=8, after_batch=stop)
    assert 0 < len(calls(first)) < len(texts)
    assert tagging.ENRICHED not in store.current()
    tagged = tagging.tag_products(store, rows, model, run="a", batch_rows=8)
    assert calls(first) == sorted(texts)
    assert {r.description: r.llm_tags for r in tagged.collect()} == {
        **{t: t.upper() for t in texts}, "text 3": "Error: no answer", None: None}
    assert tagged.count() == 2 * len(texts) + 1

    second = os.path.join(scratch, "calls-2")
    tagged = tagging.tag_products(store, products(texts + ["new"]), counting_model(second), run="b")
    assert calls(second) == ["new", "text 3"]
    assert {r.llm_tags for r in tagged.collect()} == {t.upper() for t in [*texts, "new"]}


def test_marts_built_again_after_a_failure_repeat_no_call(spark, scratch):
    store, folder = LoadStore(spark, scratch, "tagged_marts"), os.path.join(scratch, "calls")
    items, products, lookup = frames(spark)
    store.publish(store.stage({"transaction_line_item": items, "product_data": products, "supplier_sku_lookup": lookup}))

    def fail(step):
        raise RuntimeError(step)

    with pytest.raises(RuntimeError):
        flows.staging_to_marts(store, counting_model(folder), after_step=fail)
    flows.staging_to_marts(store, counting_model(folder))
    assert calls(folder) == sorted({r.description for r in products.collect() if r.description is not None})


def test_case_order_and_repetition_of_tags_do_not_matter(spark):
    columns = "customer_product_id string, llm_tags string"
    items = spark.createDataFrame(ITEMS, ITEM_COLUMNS)
    plain = [("P1", "a, b"), ("P2", "b"), ("P2", "b"), ("P3", None), ("P4", "Error: a, b"), ("P5", "c"), ("P4", " , ")]
    other = [("P1", ' B,"A",a ,, b'), ("P2", '"b" '), ("P2", "B,b"), ("P3", ""), ("P4", "Error: x"), ("P5", "C"), ("P4", None)]
    results = [sorted(tuple(r) for r in marts.revenue_by_tag(items, spark.createDataFrame(rows, columns)).collect())
               for rows in (plain, other)]
    assert results[0] == results[1]
    assert [(tag, products, lines, int(revenue)) for tag, products, lines, revenue in results[0]] == [("a", 1, 2, 30), ("b", 2, 4, 230)]


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_revenue_by_tag_matches_expected_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches(loading.revenue_by_tag(spark, root), marts.REVENUE_BY_TAG_SQL, root)


def test_long_words():
    assert enrich.long_word_tags("Big blue-ish box, für 12 tables4you") == "blue, tables"
