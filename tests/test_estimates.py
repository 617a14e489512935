"""Estimates against exact answers, and the category classifier on held-out rows."""

import math

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import approx, classify
from ledgerline.sources.tables import read_table


@pytest.fixture(params=["sf0001", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_amounts_near_the_exact_rank(spark, root):
    items = read_table(spark, root, "transaction_line_item")
    products = read_table(spark, root, "product_data")
    got = {r["category_name"]: r for r in approx.approx_revenue_quantiles(items, products).collect()}
    pairs = items.where(F.col("line_total").isNotNull()).join(products, "customer_product_id") \
        .select("category_name", "line_total").collect()
    groups = {}
    for r in pairs:
        groups.setdefault(r["category_name"], []).append(r["line_total"])
    assert got.keys() == groups.keys()
    for cat, values in groups.items():
        values.sort()
        n = len(values)
        assert got[cat]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            value = got[cat][col]
            positions = [i + 1 for i, v in enumerate(values) if v == value]
            assert positions, (cat, col)
            assert min(abs(p - target) for p in positions) <= slack, (cat, col)


def test_buyers_estimate_within_bounds(spark, root):
    items = read_table(spark, root, "transaction_line_item")
    exact = {r[0]: r[1] for r in items.groupBy("customer_product_id")
             .agg(F.count_distinct("account_id")).collect()}
    for r in approx.approx_distinct_buyers(items).collect():
        true = exact[r["customer_product_id"]]
        bound = 2 if true < 20 else 0.1 * true
        assert abs(r["buyers_estimate"] - true) <= bound


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_classifier_beats_half_on_held_out_rows(spark, request, which):
    root = request.getfixturevalue(which)
    products = read_table(spark, root, "product_data")
    categories = read_table(spark, root, "product_category")
    out = classify.classify_missing_categories(products, categories).collect()
    names = {r["category_name"] for r in categories.collect()}
    assert all(r["predicted_category"] in names for r in out)
    held = [r for r in out if r["known_category"] is not None]
    assert held and all(r["customer_product_id"][-1] in "01" for r in held)
    assert sum(r["predicted_category"] == r["known_category"] for r in held) >= len(held) / 2
    unlabelled = products.where(F.col("category_name").isNull()).count()
    assert len(out) - len(held) >= unlabelled
